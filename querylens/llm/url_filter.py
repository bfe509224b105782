"""Judge URLs by rules, and those without one by how they are spelled.

Addresses (host and path) that rules accept or reject train two character
models. A model gives the chance of a character after the characters before it,
mixing contexts of every length up to ``CONTEXT`` by how much each was seen to vary
(Witten-Bell smoothing). An address is judged by the mean difference per character
of the two log-likelihoods. The limit is set where it parts best the ruled
addresses that no model was trained on.

Counts cover every address, so the models grow with the table. They stay a table
too: addresses are joined with it character by character. All of it is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querylens.operators.skew import split_join
from querylens.session import checkpointed, work_dir

#: (accepts, host, path): fits the host and its subdomains where the path starts so.
Rule = tuple[bool, str, str]

CONTEXT = 4
#: One in so many ruled addresses sets the limit instead of training.
HELD_OUT = 5
#: Chance of a character that no context predicts.
UNSEEN = 1 / 1024
#: Steps per unit of log-likelihood in which the limit is looked for.
STEPS = 50

_START, _END = "\u0002", "\u0003"
_ADDRESS = r"(?s)\A.*?://([^/?#]*+)([^?#]*+)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def with_rule(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rule`` and ``accepts`` of the longest rule that fits ``host`` and ``path``, or nulls."""
    host, path = F.col("host"), F.col("path")
    found = accepts = F.when(F.lit(False), None)
    for accepted, domain, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found, accepts = found.when(fits, domain + start), accepts.when(fits, accepted)
    return pages.select("*", found.cast("string").alias("rule"), accepts.cast("boolean").alias("accepts"))


def _grams(addresses: DataFrame) -> DataFrame:
    """One row per character of an address and its end, with up to ``CONTEXT`` characters before it."""
    letters = F.concat(F.array_repeat(F.lit(_START), CONTEXT), F.filter(F.split(F.concat("host", "path"), ""), lambda x: x != ""), F.array(F.lit(_END)))
    gram = lambda at: F.concat(*[F.get("letters", at + k) for k in range(CONTEXT + 1)])
    return addresses.withColumn("letters", letters).withColumn(
        "gram", F.explode(F.transform(F.sequence(F.lit(0), F.size("letters") - CONTEXT - 1), gram))).drop("letters")


def character_model(addresses: DataFrame) -> DataFrame:
    """(gram, rows, ratio): log-likelihood ratio of each gram's last character after the others.

    ``addresses`` has host, path and ``trains``: true for accepted, false for rejected
    addresses and null for those that only need a ratio.
    """
    seen = lambda wanted: F.sum(F.when(F.col("trains") == wanted, 1).otherwise(0))
    grams = checkpointed(_grams(addresses).groupBy("gram").agg(
        seen(True).alias("good"), seen(False).alias("bad"), F.count(F.lit(1)).alias("rows")))
    ends = grams.select("gram", "good", "bad", F.explode(F.transform(F.sequence(F.lit(1), F.lit(CONTEXT + 1)), lambda k: F.right("gram", k))).alias("end"))
    counts = ends.groupBy("end").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    before = F.expr("left(end, length(end) - 1)").alias("before")
    total = lambda c: (F.sum(c).alias(f"{c}_total"), F.count(F.when(F.col(c) > 0, 1)).alias(f"{c}_kinds"))
    contexts = counts.groupBy(F.length("end").alias("size"), before).agg(*total("good"), *total("bad"))
    levels = checkpointed(counts.select("end", F.length("end").alias("size"), before, "good", "bad").join(contexts, ["size", "before"]).drop("before"))
    orders = ends.select("gram", "end").join(levels, "end").groupBy("gram").agg(F.array_sort(F.collect_list(F.struct(
        "size", "good", "good_total", "good_kinds", "bad", "bad_total", "bad_kinds"))).alias("orders"))

    def chance(side: str) -> Column:
        mixed = lambda lower, x: F.when(x[f"{side}_total"] > 0, (x[side] + x[f"{side}_kinds"] * lower) / (x[f"{side}_total"] + x[f"{side}_kinds"])).otherwise(lower)
        return F.aggregate("orders", F.lit(UNSEEN), mixed)

    return orders.select("gram", (F.ln(chance("good")) - F.ln(chance("bad"))).alias("ratio")).join(grams.select("gram", "rows"), "gram")


def best_limit(scored: DataFrame) -> float:
    """The score above which addresses are accepted, from rows with ``score`` and ``accepts``.

    Both kinds weigh the same. The limit lies in the middle of the gap between two
    scores, the one nearest to 0 among equally good ones. Without both kinds it is 0.
    """
    counts = scored.groupBy(F.floor(F.col("score") * STEPS).alias("step")).agg(
        F.count(F.when(F.col("accepts"), 1)).alias("good"), F.count(F.when(~F.col("accepts"), 1)).alias("bad")).orderBy("step").collect()
    good, bad = sum(r["good"] for r in counts), sum(r["bad"] for r in counts)
    if not good or not bad:
        return 0.0
    choices, wrong = [], 1.0
    for r, after in zip(counts, counts[1:]):
        wrong += r["good"] / good - r["bad"] / bad
        choices.append((round(wrong, 12), abs(r["step"] + 1 + after["step"]), r["step"] + 1 + after["step"]))
    return min(choices)[2] / 2 / STEPS if choices else 0.0


def judge(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``pages`` (with a column url) plus host, path, rule, score, accepts.

    A rule decides where one fits: the longest. Elsewhere ``accepts`` tells whether
    the score lies above the limit; the score is null where a rule decides. Each
    different address counts once in training. Null URLs and those without ``://``
    have an empty address, which is judged like any other. Without ruled addresses
    of both kinds all scores are equal or one-sided, and the limit is 0.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "score", "accepts")]
    parsed = with_rule(pages.select(*own, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")), rules)
    address = ["host", "path"]
    held = F.pmod(F.xxhash64(*address), F.lit(HELD_OUT)) == 0
    addresses = checkpointed(parsed.groupBy(*address).agg(F.any_value("accepts").alias("accepts"), F.count(F.lit(1)).alias("pages")).withColumn("held", held))
    path = work_dir(pages.sparkSession, "address-model")
    character_model(addresses.select(*address, F.when(~F.col("held"), F.col("accepts")).alias("trains"))).write.parquet(path)
    model = pages.sparkSession.read.parquet(path)
    judged = _grams(addresses.where("accepts is null or held").select(*address, "accepts", "pages"))
    scored = checkpointed(split_join(judged, model.select("gram", "ratio"), ["gram"], counts=model.select("gram", "rows")).groupBy(
        *address, "accepts", "pages").agg(F.avg("ratio").alias("score")))
    limit = best_limit(scored.where("accepts is not null"))
    open_ = scored.where("accepts is null").select(*address, "pages", "score")
    scores = split_join(parsed, open_.drop("pages"), address, "left", counts=addresses.select(*address, "pages"), rows="pages")
    return scores.select(*own, *address, "rule", "score", F.coalesce("accepts", F.col("score") > limit).alias("accepts"))
