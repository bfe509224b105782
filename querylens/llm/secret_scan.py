"""Scan the texts of a corpus for secrets, each distinct content once.

Texts are addressed by the SHA-256 of their content. A ledger keeps, for every
content and version of the rules, the spans found in it. A scan reads only the
contents that the ledger lacks under the current rules, one copy of each, and
findings are joined back to every document that has the content. So old versions,
copies and later runs cost a hash, and a change of the rules scans all anew.

A span runs from the first character of a match to the one after its last, in
code points.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, group that must reach a length, and that length; in order of report.
RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    # The whole key up to its END line; without one, all base64 text that follows and its short last run.
    ("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
                    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
                    r"|(?:\s*+[A-Z][A-Za-z-]{2,20}:\x20[^\r\n]*+)*+"
                    r"(?:(?:[^A-Za-z0-9+/=-]{0,20}+[A-Za-z0-9+/]{16,}+={0,2}+)++(?:[^A-Za-z0-9+/=-]{0,20}+[A-Za-z0-9+/]++={0,2}+)?+)?+)", 0, 1),
    ("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
    ("source_host_token", r"gh[opsur]_[A-Za-z0-9]{36,}", 0, 1),
)
RULES_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _content(text: str = "text") -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(text: str, rank: int) -> Column:
    """Spans of one rule: the lengths of what lies between and inside matches give their places."""
    kind, pattern, group, least = RULES[rank]
    rule = F.lit(pattern)
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.transform(F.regexp_extract_all(text, rule, F.lit(0)), F.length).alias("size"),
                         F.transform(F.regexp_extract_all(text, rule, F.lit(group)), F.length).alias("value"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + x["size"]).alias("end"), F.lit(kind).alias("kind")))
        return F.struct((start + F.coalesce(x["size"], F.lit(0))).alias("at"),
                        F.when(x["value"] >= least, F.concat(done["found"], span)).otherwise(done["found"]).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found")), step)["found"]
    return F.when(F.col(text).rlike(pattern), found).otherwise(F.array().cast(SPANS))


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """New ledger rows (content, rules, spans) for contents not yet scanned under the current rules.

    Null counts as the empty text. Contents without secrets get a row without spans.
    """
    contents = docs.select(_content().alias("content"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:
        contents = contents.join(ledger.where(F.col("rules") == RULES_VERSION).select("content"), "content", "left_anti")
    return contents.dropDuplicates(["content"]).select(
        "content", F.lit(RULES_VERSION).alias("rules"),
        F.array_sort(F.concat(*[_matches("text", rank) for rank in range(len(RULES))])).alias("spans"))


def secrets_of(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """(doc_id, content, spans) of every document, from a ledger that covers them.

    Spans are sorted by start, then by rule. Repeated rows and copies each get
    the findings of their content.
    """
    known = ledger.where((F.col("rules") == RULES_VERSION) & (F.size("spans") > 0)).select("content", "spans").dropDuplicates(["content"])
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _content().alias("content")).join(known, "content", "left").select(
        "doc_id", "content", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def redact(docs: DataFrame, ledger: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span of their texts replaced by ``mark``; overlapping spans become one.

    ``n_chars``, if there is such a column, follows the new text. Texts without
    secrets, null ones too, stay as they are, and so do all other columns.
    """
    known = ledger.where((F.col("rules") == RULES_VERSION) & (F.size("spans") > 0)).select(
        F.col("content").alias("_content"), F.col("spans").alias("_spans")).dropDuplicates(["_content"])

    def step(done: Column, x: Column) -> Column:
        between = F.substr(F.col("text"), done["at"] + 1, x["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], x["end"]).alias("at"),
            F.when(x["start"] >= done["at"], F.concat(done["out"], between, F.lit(mark))).otherwise(done["out"]).alias("out"))

    text = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda done: F.concat(done["out"], F.substr(F.col("text"), done["at"] + 1)))
    new = {"text": F.when(F.col("_spans").isNull(), F.col("text")).otherwise(text)}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length(text).cast(docs.schema["n_chars"].dataType))
    return docs.join(known, _content() == F.col("_content"), "left").select(*[new[c].alias(c) if c in new else docs[c] for c in docs.columns])
