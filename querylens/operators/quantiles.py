"""Exact nearest-rank percentiles that do not hold a group in one task.

The p-th percentile of a group is the smallest value with at least a share p of
the group's non-NULL values at or below it: the value of rank ceil(p * n).

Values are counted first, so ties cost one row however many they are. Each value
then falls into a magnitude band, a fixed function of the value that keeps the
order. Ranks are running counts within a band plus the counts of the bands below,
so a group is spread over its bands and no task sorts or keeps all of it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bands per doubling of the value.
BANDS = 16


def nearest_rank(p: float, n: Column) -> Column:
    """ceil(p * n) computed exactly (p as a decimal), at least 1."""
    return F.greatest(F.lit(1).cast("bigint"), F.ceil(F.lit(str(p)).cast("decimal(18,10)") * n.cast("decimal(19,0)")).cast("bigint"))


def magnitude_band(value: Column) -> Column:
    """A number that never falls as the value grows."""
    size = F.floor(F.log2(F.abs(value.cast("double")) + 1) * BANDS)
    return F.when(value < 0, -1 - size).otherwise(size)


def grouped_percentiles(df: DataFrame, keys: list[str], measures: list[str], probs: dict[str, float]) -> DataFrame:
    """Exact percentiles of several measures per group: columns ``<measure>_<name>``.

    ``probs`` maps names to shares in (0, 1]. NULLs do not count; a measure with
    nothing else in a group has NULL percentiles there.
    """
    stacked = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(m).alias("_m"), F.col(m).cast("bigint").alias("_x")) for m in measures
    ])).alias("_s")).select(*keys, "_s._m", "_s._x")
    counts = stacked.groupBy(*keys, "_m", "_x").agg(F.count("_x").alias("_c")).withColumn("_b", magnitude_band(F.col("_x")))
    group = [*keys, "_m"]
    below = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bands = counts.groupBy(*group, "_b").agg(F.sum("_c").alias("_size")).select(
        *[F.col(c).alias(f"_of_{c}") for c in (*group, "_b")], F.coalesce(F.sum("_size").over(below), F.lit(0)).alias("_below"),
        F.sum("_size").over(Window.partitionBy(*group)).alias("_n"))
    inside = F.sum("_c").over(Window.partitionBy(*group, "_b").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*group, "_b")))
    ranked = counts.withColumn("_inside", inside).join(bands, same).withColumn("_upto", F.col("_below") + F.col("_inside"))
    holds = lambda p: (F.col("_upto") - F.col("_c") < nearest_rank(p, F.col("_n"))) & (nearest_rank(p, F.col("_n")) <= F.col("_upto"))
    return ranked.groupBy(*keys).agg(*[
        F.max(F.when((F.col("_m") == m) & holds(p), F.col("_x"))).alias(f"{m}_{name}") for m in measures for name, p in probs.items()])
