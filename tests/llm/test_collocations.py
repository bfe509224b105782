"""Frequent phrases against a count of every phrase, on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from querylens.llm import collocations as c


def _expected(rows, longest, least, most, covered):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[k : k + len(p)] == p for k in range(len(q) - len(p) + 1))
        found = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and inside(p, q) for q, b in candidates.items()):
                continue
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, totals[lang], -score)
                for k, (score, a, p, left, right) in enumerate(sorted(found)[:most])]
    return sorted(out)


def _rows(seed: int) -> list[tuple[str | None, str | None]]:
    pick = random.Random(seed)
    words = "New york City of the é ßa  x İ 12 a-b".split(" ")
    rows = [("en", None), (None, ""), ("und", " \t"), ("en", "new york\x0bnew york"), (None, "one")]
    for k in range(160):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(pick.randrange(60)))
        rows.append((pick.choice(["en", "en", "de", None]), text + pick.choice(["", "new York city of", "of the ßa"])))
    return [*rows, ("de", "again and again " * 400)]


@pytest.fixture()
def texts(spark):
    return lambda rows: spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, count int")


def test_phrases_match_a_full_count(texts):
    rows = _rows(3)
    for most in (2000, 5):
        got = sorted(tuple(r) for r in c.collocations(texts(rows), least=12, most=most).collect())
        assert got == _expected(rows, 4, 12, most, 80) and len(got) > 10


@pytest.mark.parametrize("chunk, bits", [(1 << 23, 64), (64, 64), (1 << 23, 1), (64, 0)])
def test_counts_hold_for_any_chunk_size_and_for_shared_fingerprints(monkeypatch, chunk, bits):
    """Fingerprints of one bit make nearly every phrase collide with others."""
    rows, real = _rows(4), c.Chunk.prints
    keep = np.uint64((1 << 64) - (1 << (64 - bits)))
    monkeypatch.setattr(c, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(c.Chunk, "prints", lambda self, at, length: real(self, at, length) & keep)
    batch = pa.RecordBatch.from_pydict({"lang": [lang or "und" for lang, _ in rows], "text": [text for _, text in rows]})
    everything = SimpleNamespace(value=np.full(1 << (c.TABLE_BITS - 6), ~np.uint64(0)))
    got = Counter()
    for out in c._written(3, everything)(iter([batch])):
        for lang, phrase, count in zip(*(out[k].to_pylist() for k in ("lang", "phrase", "count")), strict=True):
            got[lang, phrase] += count
    want = Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            want[lang or "und", None] += len(words)
            want.update((lang or "und", " ".join(words[k : k + n])) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    assert +got == +want


def test_no_texts(texts):
    assert c.collocations(texts([])).collect() == []
