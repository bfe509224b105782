"""Summaries of query classes that can be stored by day and merged over any range.

A day's summary has exact counts and two sketches: one of query times, for
percentiles (KLL), and one of users, for their number (HyperLogLog). Merged sketches
are as exact as one built from all events, so months, or any other range, come
from a row per class and day. Days don't depend on each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the time sketch; ranks are off by less than 0.3%, and exact up to about this many values.
TIME_SKETCH = 1600
#: Users are counted to within 1% (one standard error); small numbers are exact.
USER_SKETCH = 14
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def daily(classed: DataFrame) -> DataFrame:
    """One summary per class and UTC day of ``start_time``; events without one are left out."""
    return classed.where("start_time is not null").groupBy("class_id", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("queries"), F.count("query_time_us").alias("timed"),
        F.coalesce(F.sum("query_time_us"), F.lit(0)).cast("bigint").alias("query_time_us"),
        F.kll_sketch_agg_bigint("query_time_us", TIME_SKETCH).alias("times"),
        F.hll_sketch_agg("user_name", USER_SKETCH).alias("users"))


def merged(summaries: DataFrame, *keys) -> DataFrame:
    """Summaries of the same classes over longer ranges, given by ``keys``."""
    rows = summaries.groupBy(*keys, "class_id").agg(
        F.countDistinct("day").alias("days"), *[F.sum(c).cast("bigint").alias(c) for c in ("queries", "timed", "query_time_us")],
        F.kll_merge_agg_bigint("times").alias("times"), F.hll_union_agg("users").alias("users"))
    share = lambda p: F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_bigint("times", F.lit(p)))
    return rows.select("*", *[share(p).alias(name) for name, p in PERCENTILES.items()],
                       F.hll_sketch_estimate("users").cast("double").alias("users_est")).drop("times", "users")


def monthly(summaries: DataFrame) -> DataFrame:
    """One row per month (its first day) and class."""
    return merged(summaries, F.trunc("day", "month").alias("month")).select(
        "month", "class_id", "days", "queries", "timed", "query_time_us", *PERCENTILES, "users_est")
