"""Counts that describe a text, as Spark SQL expressions.

Words are runs of characters other than ASCII white space. A null text counts as
empty, and every count of it is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def _repeated_words(sorted_windows: str, n: Column) -> Column:
    """Positions of windows that have an equal neighbour in the sorted windows."""
    base = lambda x: x - F.pmod(x, n)
    equal = lambda x, at: F.coalesce(base(F.get(sorted_windows, at)) == base(x), F.lit(False))
    repeated = F.filter(F.col(sorted_windows), lambda x, k: equal(x, k + 1) | equal(x, k - 1))
    return F.sort_array(F.transform(repeated, lambda x: F.pmod(x, n)))


def with_statistics(docs: DataFrame, repeats: bool = True) -> DataFrame:
    """Add word and symbol counts to ``docs``, whose column ``text`` is dropped.

    n_words, word_chars (characters in words), n_symbols (``#*$%&|<>``),
    n_capitals, n_marks (``!|``), n_distinct (different words) and n_dup_lines (lines
    with a word that equal an earlier one). With ``repeats`` also n_repeat_words:
    words inside sequences of three that occur more than once in the text. Each
    sequence is hashed, its position kept in the low part of the hash, and equal
    ones are found as neighbours after one sort.
    """
    keep = [c for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        *keep, F.filter(F.split(text, BLANKS), lambda x: x != "").alias("_words"), lines.alias("_lines"),
        *(F.regexp_count(text, F.lit(p)).cast("bigint").alias(c) for c, p in
          (("n_symbols", "[#*$%&|<>]"), ("n_capitals", "[A-Z]"), ("n_marks", "[!|]"))))
    counts = [
        F.size("_words").cast("bigint").alias("n_words"), F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        "n_symbols", "n_capitals", "n_marks", F.size(F.array_distinct("_words")).cast("bigint").alias("n_distinct"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines")]
    if not repeats:
        return split.select(*keep, *counts)
    size = F.size("_words").cast("bigint")
    window = lambda i: F.shiftright(F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)), 1)
    hashed = split.select(*keep, *counts, F.when(size >= 3, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3), lambda i: window(i) - F.pmod(window(i), size) + i))).alias("_windows"))
    found = hashed.select(*[c for c in hashed.columns if c != "_windows"], _repeated_words("_windows", F.col("n_words")).alias("_at"))
    reach = F.transform("_at", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("_at", k + 1) - p, F.lit(3))))
    return found.select(*[c for c in found.columns if c != "_at"], F.coalesce(
        F.aggregate(reach, F.lit(0).cast("bigint"), lambda a, b: a + b), F.lit(0)).cast("bigint").alias("n_repeat_words"))
