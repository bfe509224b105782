"""Literal masking of plan and trace text.

Plans and optimizer traces repeat the literals of the statements they explain.
Before they are shared, every literal value found in a collection's plan text
(single-quoted anywhere, double-quoted inside condition payloads) is replaced,
wherever it occurs in that collection's lines, quoted or bare, by its shape
(see :func:`querylens.functions.literals.literal_shape`).

Masking is one left-to-right pass per line over an alternation of the values
that can occur in that line, longest first, with word-boundary guards on edges
that are word characters. The regex engine's leftmost match, with alternatives
tried in order, is exactly "the longest value at the first position where any
value occurs", and scanning resumes after the match, so replaced text is never
rescanned. The candidate values of a line come from joining its word runs with
each value's longest word run (:func:`line_candidates`), so no line ever needs
its collection's whole dictionary, however large that grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querylens.functions.literals import (
    CONDITION_MARKERS,
    DOUBLE_QUOTED_VALUE,
    QUOTED_LITERAL,
    WORD_CHAR,
    literal_shape,
)
from querylens.session import kept

LINE_KEYS = ["collection_id", "file_name", "line_no"]


def load_plan_text(plan_lines: DataFrame) -> DataFrame:
    """Distinct numbered lines per file, minus the empty line after a final newline."""
    lines = plan_lines.dropDuplicates(LINE_KEYS)
    last = lines.groupBy("collection_id", "file_name").agg(
        F.max(F.struct("line_no", "line")).alias("_last"))
    trailing = last.where(F.col("_last.line") == "").select(
        "collection_id", "file_name", F.col("_last.line_no").alias("line_no"))
    return lines.join(trailing, LINE_KEYS, "left_anti").select(*LINE_KEYS, "line")


def _numbered(lines: DataFrame, values: Column) -> DataFrame:
    filled = F.filter(values, lambda v: v != "")
    return lines.select(*LINE_KEYS, F.posexplode(filled).alias("_pos", "value")).select(
        *LINE_KEYS, (F.col("_pos") + 1).cast("int").alias("occurrence"), "value")


def quoted_literals(plan_lines: DataFrame) -> DataFrame:
    """Every non-empty single-quoted literal, numbered per line."""
    lines = plan_lines.dropDuplicates(LINE_KEYS)
    return _numbered(lines, F.regexp_extract_all(F.col("line"), F.lit(QUOTED_LITERAL), 1))


def condition_payload(line: Column) -> Column:
    after = F.regexp_extract(line, r"(?s)^[^:]*:(.*)\z", 1)
    p = F.regexp_replace(after, "^[ \t]+|[ \t]+$", "")
    p = F.regexp_replace(p, r",\z", "")
    wrapped = (F.length(p) >= 2) & p.startswith('"') & p.endswith('"')
    p = F.when(wrapped, p.substr(F.lit(2), F.length(p) - 2)).otherwise(p)
    return F.regexp_replace(p, r'\\"', '"')


def condition_literals(plan_lines: DataFrame) -> DataFrame:
    """Double-quoted values in the payload of condition, query and message lines."""
    lines = plan_lines.dropDuplicates(LINE_KEYS)
    marked = F.lit(False)
    for m in CONDITION_MARKERS:
        marked = marked | F.col("line").contains(m)
    hits = lines.where(marked & F.col("line").contains(":"))
    return _numbered(hits, F.regexp_extract_all(condition_payload(F.col("line")),
                                                F.lit(DOUBLE_QUOTED_VALUE), 1))


def literal_occurrences(plan_lines: DataFrame) -> DataFrame:
    return quoted_literals(plan_lines).unionByName(condition_literals(plan_lines))


def literal_shapes(plan_lines: DataFrame) -> DataFrame:
    values = literal_occurrences(plan_lines).select("value").distinct()
    return values.select("value", literal_shape(F.col("value")).alias("shape"))


def literal_dictionary(plan_lines: DataFrame) -> DataFrame:
    values = literal_occurrences(plan_lines).select("collection_id", "value").distinct()
    return values.select("collection_id", "value", literal_shape(F.col("value")).alias("shape"))


def literal_shape_census(plan_lines: DataFrame) -> DataFrame:
    occ = literal_occurrences(plan_lines).withColumn("shape", literal_shape(F.col("value")))
    return occ.groupBy("collection_id", "shape").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("value").alias("distinct_values"),
        F.count_distinct("file_name").alias("files"),
    )


def value_pattern(value: Column) -> Column:
    """A literal-text regex for one value, guarded on word-character edges."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    before = F.when(F.substring(value, 1, 1).rlike(f"^{WORD_CHAR}"), F.lit(f"(?<!{WORD_CHAR})")).otherwise(F.lit(""))
    after = F.when(F.substring(value, -1, 1).rlike(f"^{WORD_CHAR}"), F.lit(f"(?!{WORD_CHAR})")).otherwise(F.lit(""))
    return F.concat(before, quoted, after)


WORD_RUN = "[A-Za-z0-9_]+"
#: Characters of the sequences that values without a word run are found by.
SYMBOLS = 3


def _symbol_runs(text: Column, length: int) -> Column:
    """All sequences of ``length`` characters without a word character, overlapping ones too."""
    return F.regexp_extract_all(text, F.lit(f"(?=([^A-Za-z0-9_]{{{length}}}))"), 1)


def _longest_run(value: Column) -> Column:
    runs = F.regexp_extract_all(value, F.lit(WORD_RUN), 0)
    return F.aggregate(runs, F.lit(""), lambda acc, r: F.when(F.length(r) > F.length(acc), r).otherwise(acc))


def _symbol_anchors(values: DataFrame) -> DataFrame:
    """For values without a word run, the symbol sequence that the fewest values of the collection share."""
    length = F.length("value")
    runs = F.when(length == 1, _symbol_runs(F.col("value"), 1)).when(length == 2, _symbol_runs(F.col("value"), 2)).otherwise(
        _symbol_runs(F.col("value"), SYMBOLS))
    each = values.select("collection_id", "value", F.explode(F.array_distinct(runs)).alias("anchor"))
    shared = each.groupBy("collection_id", "anchor").agg(F.count(F.lit(1)).alias("_values"))
    return each.join(shared, ["collection_id", "anchor"]).groupBy("collection_id", "value").agg(
        F.min(F.struct("_values", "anchor")).alias("_rarest")).select("collection_id", F.col("_rarest.anchor").alias("anchor"), "value")


def line_candidates(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each line with the dictionary values that can occur in it (``_cands``).

    Where a value matches, each of its word runs appears in the line as a whole
    word run: interior runs are bounded by the value's own other characters,
    and runs at its edges by the word-boundary rule. Joining the lines' word
    runs with each value's longest run therefore finds every value that can
    occur in a line, with a fan-out bounded per line rather than a whole
    dictionary per collection. Values without any word run (punctuation, other
    scripts) are found by their rarest sequence of three characters, or by all
    of theirs if they are shorter. Only collections that have such values pay for it.
    """
    anchors = dictionary.select("collection_id", "value", _longest_run(F.col("value")).alias("anchor"))
    worded = anchors.where(F.col("anchor") != "").select("collection_id", "anchor", "value")
    symbols = anchors.where(F.col("anchor") == "").select("collection_id", "value")
    line = F.col("line")
    runs = lambda table, found: table.select(*LINE_KEYS, F.explode(F.array_distinct(found)).alias("anchor"))
    symbol_lines = runs(lines.join(symbols.select("collection_id").distinct(), "collection_id", "left_semi"),
                        F.concat(*[_symbol_runs(line, n) for n in range(1, SYMBOLS + 1)]))
    words = runs(lines, F.regexp_extract_all(line, F.lit(WORD_RUN), 0)).join(worded, ["collection_id", "anchor"])
    hits = words.unionByName(symbol_lines.join(_symbol_anchors(symbols), ["collection_id", "anchor"])).groupBy(*LINE_KEYS).agg(F.collect_set("value").alias("_vals"))
    return lines.join(hits, LINE_KEYS, "left").withColumn("_cands", F.coalesce("_vals", F.array().cast("array<string>"))).drop("_vals")


def alternation(values: Column) -> Column:
    """Values as one regex alternation, longest first, each as guarded literal text."""
    ordered = F.array_sort(F.transform(values, lambda v: F.struct((-F.length(v)).alias("len"), v.alias("v"))))
    return F.array_join(F.transform(ordered, lambda x: value_pattern(x["v"])), "|")


def mask_lines(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace every dictionary value of a line's collection by its shape, in one pass."""
    cands = line_candidates(lines, dictionary)
    pat = F.concat(F.lit("(?s)(.*?)("), alternation(F.col("_cands")), F.lit(r"|\z)"))
    gaps = F.regexp_extract_all(F.col("line"), F.col("_pat"), 1)
    hits = F.regexp_extract_all(F.col("line"), F.col("_pat"), 2)
    rebuilt = F.array_join(
        F.zip_with(gaps, hits, lambda g, h: F.concat(
            F.coalesce(g, F.lit("")), F.when(F.coalesce(h, F.lit("")) == "", F.lit("")).otherwise(literal_shape(h)))),
        "")
    masked = F.when(F.size("_cands") == 0, F.col("line")).otherwise(rebuilt)
    return cands.withColumn("_pat", F.when(F.size("_cands") > 0, pat)).select(*LINE_KEYS, masked.alias("line"))


def mask_plan_literals(plan_lines: DataFrame) -> DataFrame:
    return mask_lines(load_plan_text(plan_lines), literal_dictionary(plan_lines))


def leak_check(masked: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every (line, value) where a dictionary value still occurs in a masked line.

    Each value that can occur in a line (see :func:`line_candidates`) is looked for
    by itself, so values that begin or hold one another are all reported.
    """
    pairs = line_candidates(masked, dictionary).select(*LINE_KEYS, "line", F.explode("_cands").alias("value"))
    left = F.col("line").contains(F.col("value")) & F.regexp_like("line", F.concat(F.lit("(?s)"), value_pattern(F.col("value"))))
    return pairs.where(left).select(*LINE_KEYS, "value")


def masking_leak_check(plan_lines: DataFrame) -> DataFrame:
    # The dictionary feeds both the masking pattern and the search for leaks, and
    # the masked lines are read for their words, their symbols and the search.
    dictionary = kept(literal_dictionary(plan_lines))
    return leak_check(kept(mask_lines(load_plan_text(plan_lines), dictionary)), dictionary)
