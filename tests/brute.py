"""Plain-Python versions of the review rules, written for clarity, not speed.

Tests compare the Spark jobs with these on small inputs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

USE = re.compile(r"^use\s+(\S+?)\s*;\s*$", re.I)
SET_TS = re.compile(r"^SET timestamp=([0-9]+);")
SCHEMA = re.compile(r"(?:^|\s)Schema: (\S+)")


def is_banner(line: str) -> bool:
    return ((", Version: " in line and "started with:" in line) or line.startswith("Tcp port:")
            or re.match(r"^Time\s+Id", line) is not None)


def parse_file(lines: list[tuple[int, str]]):
    """Records of one file as dicts (all records, with has_timing/has_statement)."""
    lines = sorted(dict(lines).items())
    records, cur = [], None
    last_db = None
    for no, line in lines:
        if line.startswith("# User@Host: "):
            if cur:
                records.append(cur)
            cur = {"line_no": no, "uh": line, "lines": [], "prior_db": last_db}
            continue
        if line.startswith("# Time:") or (is_banner(line) and not line.startswith("# ")):
            if cur:
                records.append(cur)
            cur = None
            if is_banner(line) and not line.startswith("# "):
                last_db = None
            continue
        m = USE.match(line) if not line.startswith("# ") else None
        if m:
            last_db = m.group(1)
        elif line.startswith("# ") and not line.startswith(("# Query_time:", "# administrator command:")):
            s = SCHEMA.search(line)
            if s:
                last_db = s.group(1)
        if cur is not None:
            cur["lines"].append((no, line))
    if cur:
        records.append(cur)
    out = []
    for r in records:
        body = r["lines"]
        qt = next((l for _, l in body if l.startswith("# Query_time:")), None)
        set_no = next((n for n, l in body if not l.startswith("# ") and SET_TS.match(l)
                       and not USE.match(l)), None)
        if set_no is None:
            heads = [n for n, l in body
                     if (l.startswith("# ") and not l.startswith("# administrator command:"))
                     or (not l.startswith("# ") and USE.match(l) and not is_banner(l))]
            head_end = max(heads) if heads else r["line_no"]
        else:
            head_end = set_no
        stmt = [(n, l) for n, l in body if n > head_end]
        uses = [USE.match(l).group(1) for n, l in body
                if n <= head_end and not l.startswith("# ") and not is_banner(l) and USE.match(l)]
        schemas = [SCHEMA.search(l).group(1) for n, l in body
                   if l.startswith("# ") and not l.startswith(("# Query_time:", "# administrator command:"))
                   and SCHEMA.search(l)]
        db = uses[-1] if uses else (schemas[-1] if schemas else r["prior_db"])
        text = "\n".join(l[2:] if l.startswith("# administrator command:") else l for _, l in stmt)
        if text.endswith(";"):
            text = text[:-1]
        ts = None
        if set_no is not None:
            ts_line = dict(body)[set_no]
            ts = dt.datetime.fromtimestamp(int(SET_TS.match(ts_line).group(1)), dt.timezone.utc)

        def sec(field):
            m = re.search(field + r":\s*([0-9]+(?:\.[0-9]+)?)", qt or "")
            return int((Decimal(m.group(1)).quantize(Decimal("0.000001"), ROUND_HALF_UP) * 1000000)) if m else None

        def cnt(field):
            m = re.search(field + r":\s*([0-9]+)", qt or "")
            return int(m.group(1)) if m else None

        m_user = re.match(r"^# User@Host: ([^\[]*)", r["uh"])
        m_id = re.search(r"Id:\s*([0-9]+)", r["uh"])
        out.append({
            "line_no": r["line_no"], "line_count": 1 + len(body), "has_timing": qt is not None,
            "has_statement": bool(stmt), "start_time": ts, "user_name": m_user.group(1),
            "thread_id": int(m_id.group(1)) if m_id else None, "query_time_us": sec("Query_time"),
            "lock_time_us": sec("Lock_time"), "rows_sent": cnt("Rows_sent"),
            "rows_examined": cnt("Rows_examined"), "db": db, "sql_text": text,
        })
    return out


def parse_lines(rows):
    """rows: iterable of (collection_id, file_path, line_no, line) -> well-formed events."""
    files = defaultdict(list)
    for c, f, n, l in rows:
        files[(c, f)].append((n, l))
    events = []
    for (c, f), ls in files.items():
        for r in parse_file(ls):
            if r["has_timing"] and r["has_statement"]:
                events.append({"collection_id": c, "file_path": f, **r})
    return events


# ------------------------------------------------------------ fingerprints

def _skip_quoted(s: str, i: int, q: str) -> int:
    """Index after the quoted token starting at s[i] == q (or len(s) if unterminated)."""
    j = i + 1
    while j < len(s):
        ch = s[j]
        if ch == "\\":
            j += 2
            continue
        if ch == q:
            if q != "`" and j + 1 < len(s) and s[j + 1] == q:
                j += 2
                continue
            return j + 1
        j += 1
    return len(s)


def fingerprint(sql: str) -> str:
    # Steps 1 and 2: one left-to-right scan; comments dropped, strings to '?'.
    out, i = [], 0
    while i < len(sql):
        ch = sql[i]
        if ch in "'\"":
            i = _skip_quoted(sql, i, ch)
            out.append("?")
        elif ch == "`":
            k = sql.find("`", i + 1)
            k = len(sql) if k < 0 else k + 1
            out.append(sql[i:k])
            i = k
        elif sql.startswith("/*", i):
            k = sql.find("*/", i + 2)
            i = len(sql) if k < 0 else k + 2
        elif sql.startswith("-- ", i) or ch == "#":
            k = sql.find("\n", i)
            i = len(sql) if k < 0 else k
        else:
            out.append(ch)
            i += 1
    s = "".join(out).lower()
    s = re.sub(r"(?<![a-z0-9_])(?:0x[0-9a-f]+|[0-9]+(?:\.[0-9]*)?(?:e[+-]?[0-9]+)?)(?![a-z0-9_])", "?", s)
    s = re.sub(r"\(\s*\?(?:\s*,\s*\?)*\s*\)", "(?+)", s)
    s = re.sub(r"\(\?\+\)(?:\s*,\s*\(\?\+\))+", "(?+)", s)
    s = re.sub(r"[ \t\n\x0b\f\r]+", " ", s).strip(" ")
    return s.removesuffix(";").strip(" ")


def class_id(fp: str) -> str:
    return hashlib.md5(fp.encode("utf-8")).hexdigest()[:16].upper()


# ------------------------------------------------------------ literals

def quoted_literals(line: str) -> list[str]:
    vals, i = [], 0
    while i < len(line):
        if line[i] != "'":
            i += 1
            continue
        j = i + 1
        closed = None
        while j < len(line):
            ch = line[j]
            if ch == "\\":
                j += 2
                continue
            if ch == "'":
                if j + 1 < len(line) and line[j + 1] == "'":
                    j += 2
                    continue
                closed = j
                break
            j += 1
        if closed is None:
            break
        if closed > i + 1:
            vals.append(line[i + 1:closed])
        i = closed + 1
    return vals


MARKERS = ("attached_condition", "Message:", "expanded_query", "original_condition",
           "resulting_condition", "attached", "constant_condition_in_bnl")


def condition_literals(line: str) -> list[str]:
    if not any(m in line for m in MARKERS) or ":" not in line:
        return []
    p = line.split(":", 1)[1].strip(" \t")
    if p.endswith(","):
        p = p[:-1]
    if len(p) >= 2 and p.startswith('"') and p.endswith('"'):
        p = p[1:-1]
    p = p.replace('\\"', '"')
    return [v for v in re.findall(r'"([^"]*)"', p) if v]


def shape(v: str) -> str:
    if re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return "date"
    out = v[0] if v[:1] in ("%", "_") else ""
    if re.fullmatch(r"[0-9]+", v):
        out += "intfloat"
    elif re.fullmatch(r"[0-9.,]+", v):
        out += "float"
    else:
        out += "alpha"
    inner = v[1:-1] if len(v) > 2 else ""
    if "%" in inner:
        out += "-perc"
    if "_" in inner:
        out += "-unders"
    if v[-1:] in ("%", "_"):
        out += v[-1]
    return out


WORD = re.compile(r"[A-Za-z0-9_]")


def _fits(line: str, pos: int, v: str) -> bool:
    if not line.startswith(v, pos):
        return False
    if WORD.match(v[0]) and pos > 0 and WORD.match(line[pos - 1]):
        return False
    end = pos + len(v)
    if WORD.match(v[-1]) and end < len(line) and WORD.match(line[end]):
        return False
    return True


def mask(line: str, dictionary: dict[str, str]) -> str:
    values = sorted(dictionary, key=len, reverse=True)
    out, i = [], 0
    while i < len(line):
        hit = next((v for v in values if _fits(line, i, v)), None)
        if hit is None:
            out.append(line[i])
            i += 1
        else:
            out.append(dictionary[hit])
            i += len(hit)
    return "".join(out)


def leaks(line: str, values) -> set[str]:
    return {v for v in values if any(_fits(line, i, v) for i in range(len(line)))}


# ------------------------------------------------------------ numbers

def nearest_rank(values, p):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    k = max(1, math.ceil(Decimal(str(p)) * len(vals)))
    return vals[k - 1]


def r2(n: int, d: int) -> Decimal:
    if d == 0:
        return Decimal(0)
    q = (Decimal(abs(n)) / Decimal(abs(d))).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return -q if (n < 0) != (d < 0) and n != 0 else q
