"""Fleet statistics for which an estimate would do.

All of them are computed exactly, by combined aggregations that never hold a
large group in one task, and so stay within any error that is asked for:
percentiles come from value counts, distinct counts from deduplicated values
and heavy classes from plain counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.operators.fleet import hosts
from querylens.operators.quantiles import grouped_percentiles


def approx_class_percentiles(classed: DataFrame) -> DataFrame:
    keys = ["collection_id", "class_id"]
    n = classed.where(F.col("query_time_us").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    pct = grouped_percentiles(classed, keys, ["query_time_us"], {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return n.join(pct, keys).select(*keys, "n", *[F.col(f"query_time_us_{p}").alias(p) for p in ("p50", "p95", "p99")])


def approx_distinct_classes(classed: DataFrame, collections: DataFrame) -> DataFrame:
    named = hosts(collections).where(F.col("host").isNotNull()).select("collection_id", "host")
    # Few pairs are left of many statements before they are counted.
    pairs = classed.select("collection_id", "class_id", "user_name").distinct()
    return pairs.join(named, "collection_id").groupBy("host").agg(
        F.count_distinct("class_id").cast("double").alias("classes_est"),
        F.count_distinct("user_name").cast("double").alias("users_est"))


def approx_heavy_classes(classed: DataFrame, share: float = 0.01) -> DataFrame:
    counts = classed.groupBy("class_id").agg(F.count(F.lit(1)).alias("count_est"))
    total = classed.select(F.count(F.lit(1)).cast("double")).scalar()
    return counts.where(F.col("count_est") >= F.lit(share) * total).select(
        "class_id", "count_est", (F.col("count_est") / total).alias("share_est"))
