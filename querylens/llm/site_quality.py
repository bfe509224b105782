"""Score text quality from the text and from where it was found.

The text gives evidence by naive Bayes: the log-likelihood ratio of each binned
text statistic between good and bad labelled texts. The place gives the prior by
hierarchical empirical Bayes: the share of good texts of a path is drawn towards
its host's, and the host's towards the corpus's, by pseudo-counts estimated from
how much hosts and paths really differ. A site with few labels thus inherits from
above, and one with many speaks for itself.

Everything fitted is a sum over groups; a host with a third of all documents is
summed inside the tasks before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querylens.llm.quality_rules import FEATURES

EVIDENCE = tuple(c for c in FEATURES if c != "repeated_share")
BINS = 12


def _strength(groups: DataFrame, parent: Column) -> float:
    """Pseudo-counts by moments: what a parent's share is worth against a group's own labels.

    The spread of the groups' shares beyond what chance explains is their real
    difference; the smaller it is, the more the parent counts.
    """
    share = F.col("good") / F.col("n")
    row = groups.where("n > 0").select(
        F.sum(F.col("n") * (share - parent) ** 2).alias("spread"), F.sum(parent * (1 - parent)).alias("chance"),
        F.sum(F.col("n") * parent * (1 - parent)).alias("weight"), F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n")).first()
    if not row["groups"] or not row["weight"] or row["n"] <= row["groups"]:
        return 1000.0
    excess = max(0.0, row["spread"] - row["chance"]) * row["n"] / (row["weight"] * (row["n"] - row["groups"]))
    return min(1000.0, max(1.0, 1 / excess - 1 if excess else 1000.0))


def site_priors(labelled: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Shares of good texts by (host, path) and by host, shrunk, and that of the corpus.

    ``labelled`` has host, path and quality (1 good, 0 bad). Null is a host or path
    of its own.
    """
    sums = [F.sum("quality").alias("good"), F.count("quality").alias("n")]
    total = labelled.agg(*sums).first()
    base = ((total["good"] or 0) + 1) / (total["n"] + 2)
    hosts = labelled.groupBy("host").agg(*sums)
    weight = _strength(hosts, F.lit(base))
    hosts = hosts.select("host", ((F.col("good") + weight * base) / (F.col("n") + weight)).alias("host_share"))
    paths = labelled.groupBy("host", "path").agg(*sums).alias("p").join(
        hosts.alias("h"), F.col("p.host").eqNullSafe(F.col("h.host"))).select("p.*", "host_share")
    weight = _strength(paths, F.col("host_share"))
    return (paths.select("host", "path", ((F.col("good") + weight * F.col("host_share")) / (F.col("n") + weight)).alias("path_share")),
            hosts, base)


def _evidence(labelled: DataFrame) -> Column:
    """Sum over statistics of the log-likelihood ratio of their bin, good against bad."""
    steps = [k / BINS for k in range(1, BINS)]
    cuts = labelled.select(*[F.percentile_approx(F.expr(FEATURES[c]), steps, 10_000).alias(c) for c in EVIDENCE]).first()
    edges = {c: sorted(set(cuts[c] or [])) for c in EVIDENCE}
    place = {c: sum((F.when(F.expr(FEATURES[c]) > e, 1).otherwise(0) for e in edges[c]), F.lit(0)) for c in EVIDENCE}
    sides = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), x.alias("bin")) for c, x in place.items()])).alias("at")
    counts = {(r["at"]["name"], r["at"]["bin"]): (r["good"], r["n"]) for r in labelled.select(sides, "quality").groupBy("at").agg(
        F.sum("quality").alias("good"), F.count("quality").alias("n")).collect()}
    total = F.lit(0.0)
    for c in EVIDENCE:
        bins = [counts.get((c, b), (0, 0)) for b in range(len(edges[c]) + 1)]
        good, n = sum(g for g, _ in bins), sum(x for _, x in bins)
        ratios = [F.log(F.lit((g + 0.5) / (good + 1) * (n - good + 1) / (x - g + 0.5))) for g, x in bins]
        total = total + F.get(F.array(*ratios), place[c])
    return total


def score_quality(counted: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, host, path, prior, score, kept): chance that each text is good.

    ``counted`` has doc_id, host, path and the statistics of
    :func:`~querylens.llm.text_statistics.with_statistics`; ``labels`` has doc_id and
    quality. Sites without labels take the prior of their host or of the corpus.
    Empty texts are judged by their statistics, which are 0. Without any labels
    every score is one half.
    """
    one_label = labels.groupBy("doc_id").agg(F.max("quality").alias("quality")).where("quality is not null")
    labelled = counted.join(one_label, "doc_id")
    paths, hosts, base = site_priors(labelled)
    # One row per host or path, left to the optimizer to broadcast when they are few.
    known = counted.alias("d").join(paths.alias("p"), F.col("d.host").eqNullSafe(F.col("p.host")) & F.col("d.path").eqNullSafe(F.col("p.path")), "left").join(
        hosts.alias("h"), F.col("d.host").eqNullSafe(F.col("h.host")), "left").select("d.*", F.coalesce("path_share", "host_share", F.lit(base)).alias("prior"))
    odds = F.log(F.col("prior") / (1 - F.col("prior"))) + _evidence(labelled)
    score = 1 / (1 + F.exp(-odds))
    return known.select("doc_id", "host", "path", "prior", score.alias("score"), (score >= 0.5).alias("kept"))
