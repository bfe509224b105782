"""Learn readable quality rules from labelled texts and apply them as SQL.

A decision list is learnt by sequential covering. Each rule is a conjunction of
thresholds on text statistics that picks out low-quality texts. It grows by the
condition that gains most on two thirds of the labelled rows, is cut back while
that does not hurt on the other third, and the texts it covers are set aside for
the next rule. The list ends when a rule is no longer right most of the time.

Statistics are binned at their quantiles, and labelled rows are summed into
counts per combination of bins first; every step then is one small aggregation.
The finished list is a single Spark CASE expression.
"""

from __future__ import annotations

from functools import reduce
from math import log2
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querylens.session import checkpointed

#: What rules may test, as expressions over text statistics.
FEATURES = {
    "words": "cast(n_words as double)",
    "letters_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capitals_per_letter": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "cast(n_dup_lines as double)",
}
BINS = 24

#: (feature, above, threshold): the value lies above the threshold, or not above it.
Condition = tuple[str, bool, float]


def _test(condition: Condition) -> Column:
    name, above, threshold = condition
    value = F.expr(FEATURES[name])
    return value > threshold if above else value <= threshold


def _binned(labelled: DataFrame) -> tuple[DataFrame, dict[str, list[float]]]:
    steps = [k / BINS for k in range(1, BINS)]
    row = labelled.select(*[F.percentile_approx(F.expr(x), steps, 10_000).alias(c) for c, x in FEATURES.items()]).first()
    edges = {c: sorted(set(row[c] or [])) for c in FEATURES}
    bins = [sum((F.when(F.expr(x) > e, 1).otherwise(0) for e in edges[c]), F.lit(0)).alias(c) for c, x in FEATURES.items()]
    prune = (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("prune")
    return checkpointed(labelled.select(*bins, prune, (F.col("quality") == 0).cast("int").alias("bad")).groupBy(
        *FEATURES, "prune").agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n"))), edges


def _holds(rule: list[tuple[str, bool, int]]) -> Column:
    return reduce(and_, (F.col(c) > b if above else F.col(c) <= b for c, above, b in rule), F.lit(True))


def _best(rows: DataFrame, rule: list[tuple[str, bool, int]]) -> tuple[float, tuple[str, bool, int] | None]:
    """The condition with the largest information gain on what the rule covers."""
    sides = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("bin")) for c in FEATURES])).alias("at")
    counts = rows.where(_holds(rule)).select(sides, "bad", "n").groupBy("at").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).collect()
    best: tuple[float, tuple[str, bool, int] | None] = (0.0, None)
    for feature in FEATURES:
        bins = sorted((r["at"]["bin"], r["bad"], r["n"]) for r in counts if r["at"]["feature"] == feature)
        bad, n = sum(b for _, b, _ in bins), sum(x for _, _, x in bins)
        below_bad = below = 0
        for edge, b, x in bins[:-1]:
            below_bad, below = below_bad + b, below + x
            for above, hit, size in ((False, below_bad, below), (True, bad - below_bad, n - below)):
                gain = hit * (log2(hit / size) - log2(bad / n)) if hit else 0.0
                if gain > best[0] + 1e-9:
                    best = gain, (feature, above, edge)
    return best


def learn_rules(labelled: DataFrame, most_rules: int = 8, most_conditions: int = 3, least_precision: float = 0.7) -> list[list[Condition]]:
    """Rules for low quality, in order, from statistics with a column ``quality`` (1 good, 0 bad).

    Rows without a label do not count. Without labelled rows there are no rules.
    """
    rows, edges = _binned(labelled.where("quality is not null"))
    rules: list[list[tuple[str, bool, int]]] = []
    while len(rules) < most_rules:
        covered = reduce(or_, map(_holds, rules), F.lit(False))
        left, rule = rows.where(~covered), []
        while len(rule) < most_conditions and (condition := _best(left.where("not prune"), rule)[1]):
            rule.append(condition)
        if not rule:
            break
        sums = [F.coalesce(F.sum(F.when(_holds(rule[:k]), F.col(c))), F.lit(0)) for k in range(1, len(rule) + 1) for c in ("bad", "n")]
        seen = left.where("prune").select(*sums).first()
        worth = [(2 * seen[2 * k] - seen[2 * k + 1]) / max(1, seen[2 * k + 1]) for k in range(len(rule))]
        size = max(range(len(rule)), key=lambda k: (round(worth[k], 3), -k)) + 1
        if seen[2 * size - 1] == 0 or seen[2 * size - 2] < least_precision * seen[2 * size - 1]:
            break
        rules.append(rule[:size])
    return [[(c, above, edges[c][b] if b < len(edges[c]) else float("inf")) for c, above, b in rule] for rule in rules]


def verdict(rules: list[list[Condition]]) -> Column:
    """True for texts that no rule rejects, as one ordered CASE expression."""
    case = F.when(F.lit(False), False)
    for rule in rules:
        case = case.when(reduce(and_, map(_test, rule)), False)
    return case.otherwise(True)
