"""Workload views over classed slow events.

Inputs are events with ``class_id`` and ``fingerprint`` (see
:func:`querylens.operators.digest.add_classes`). Every view is a combined
aggregation keyed by collection, class, host, hour or day; per-server
sequences run over collection rows only, and percentiles come
from counted values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querylens.operators.digest import event_tables
from querylens.operators.fleet import consecutive_collections, hosts
from querylens.operators.quantiles import grouped_percentiles

# Query time buckets (microseconds, lower bound inclusive) and their labels.
TIME_BUCKETS = (
    (0, "1us"), (10, "10us"), (100, "100us"), (1_000, "1ms"), (10_000, "10ms"),
    (100_000, "100ms"), (1_000_000, "1s"), (10_000_000, "10s+"),
)
HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000


def time_bucket(q: Column) -> Column:
    expr = F.lit(TIME_BUCKETS[0][1])
    for lower, label in TIME_BUCKETS[1:]:
        expr = F.when(q >= lower, F.lit(label)).otherwise(expr)
    return expr


def utc_hour(ts: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / HOUR_US) * HOUR_US)


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / DAY_US).cast("int"))


def query_time_histogram(classed: DataFrame) -> DataFrame:
    return (
        classed.where(F.col("query_time_us").isNotNull())
        .groupBy("collection_id", "class_id", time_bucket(F.col("query_time_us")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def hourly_slow_load(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("start_time").isNotNull())
        .groupBy("collection_id", utc_hour(F.col("start_time")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("queries"), F.sum("query_time_us").cast("bigint").alias("total_time_us"),
             F.max("query_time_us").alias("max_time_us"), F.count_distinct("user_name").alias("users"))
    )


def class_daily_trend(classed: DataFrame) -> DataFrame:
    daily = classed.where(F.col("start_time").isNotNull()).withColumn("day", utc_day(F.col("start_time")))
    stats = daily.groupBy("class_id", "day").agg(
        F.count(F.lit(1)).alias("queries"), F.sum("query_time_us").cast("bigint").alias("total_time_us"))
    p95 = grouped_percentiles(daily, ["class_id", "day"], ["query_time_us"], {"p95": 0.95})
    return stats.join(p95, ["class_id", "day"], "left").select(
        "class_id", "day", "queries", "total_time_us", F.col("query_time_us_p95").alias("p95_time_us"))


def _server_sequence(collections: DataFrame, classed: DataFrame) -> DataFrame:
    return consecutive_collections(collections, classed.select("collection_id"))


def new_query_classes(classed: DataFrame, collections: DataFrame) -> DataFrame:
    pairs = _server_sequence(collections, classed).where(F.col("previous_collection_id").isNotNull())
    per = classed.groupBy("collection_id", "class_id").agg(F.count(F.lit(1)).alias("queries"))
    cur = pairs.join(per, "collection_id")
    prev = per.select(F.col("collection_id").alias("previous_collection_id"), "class_id")
    return cur.join(prev, ["previous_collection_id", "class_id"], "left_anti").select(
        "host", "collection_id", "previous_collection_id", "class_id", "queries")


def regressed_query_classes(classed: DataFrame, collections: DataFrame, factor: float = 2.0) -> DataFrame:
    pairs = _server_sequence(collections, classed).where(F.col("previous_collection_id").isNotNull())
    p95 = grouped_percentiles(classed, ["collection_id", "class_id"], ["query_time_us"], {"p95": 0.95}) \
        .select("collection_id", "class_id", F.col("query_time_us_p95").alias("p95")).where(F.col("p95").isNotNull())
    cur = pairs.join(p95.withColumnRenamed("p95", "new_p95"), "collection_id")
    prev = p95.select(F.col("collection_id").alias("previous_collection_id"), "class_id",
                      F.col("p95").alias("old_p95"))
    j = cur.join(prev, ["previous_collection_id", "class_id"])
    return j.where((F.col("old_p95") > 0) & (F.col("new_p95") >= factor * F.col("old_p95"))).select(
        "host", "collection_id", "previous_collection_id", "class_id", "old_p95", "new_p95",
        (F.col("new_p95") / F.col("old_p95")).alias("ratio"))


def wasteful_scan_classes(classed: DataFrame) -> DataFrame:
    per = classed.groupBy("collection_id", "class_id").agg(
        F.sum("rows_examined").cast("bigint").alias("examined"), F.sum("rows_sent").cast("bigint").alias("sent"))
    per = per.where(F.col("examined") > 0).withColumn(
        "ratio", F.col("examined") / F.greatest(F.coalesce(F.col("sent"), F.lit(0)), F.lit(1)))
    w = Window.partitionBy("collection_id").orderBy(F.desc("ratio"), F.desc("examined"), "class_id")
    return per.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "collection_id", "class_id", "examined", "sent", "ratio", "rank")


def lock_bound_classes(classed: DataFrame, share: float = 0.5) -> DataFrame:
    per = classed.groupBy("collection_id", "class_id").agg(
        F.sum("lock_time_us").cast("bigint").alias("lock_us"), F.sum("query_time_us").cast("bigint").alias("time_us"))
    return per.where((F.col("time_us") > 0) & (F.col("lock_us") >= share * F.col("time_us"))).select(
        "collection_id", "class_id", "lock_us", "time_us", (F.col("lock_us") / F.col("time_us")).alias("lock_share"))


def hot_tables(classed: DataFrame) -> DataFrame:
    groups = event_tables(classed)
    return (
        groups.select("collection_id", "queries", "time_us", F.explode("tables").alias("table_name"))
        .groupBy("table_name")
        .agg(F.sum("queries").cast("bigint").alias("queries"), F.sum("time_us").cast("bigint").alias("total_time_us"),
             F.count_distinct("collection_id").alias("collections"))
    )


def user_breakdown(classed: DataFrame) -> DataFrame:
    return classed.groupBy("collection_id", "user_name").agg(
        F.count(F.lit(1)).alias("queries"), F.sum("query_time_us").cast("bigint").alias("total_time_us"),
        F.sum("rows_examined").cast("bigint").alias("rows_examined"), F.count_distinct("class_id").alias("classes"))


def class_by_server(classed: DataFrame, collections: DataFrame) -> DataFrame:
    ev = classed.join(hosts(collections).select("collection_id", "host"), "collection_id")
    return ev.groupBy("class_id", "host").agg(
        F.count(F.lit(1)).alias("queries"), F.sum("query_time_us").cast("bigint").alias("total_time_us"),
        F.max("query_time_us").alias("max_time_us"), F.count_distinct("collection_id").alias("collections"))


def top_query_classes(classed: DataFrame, collections: DataFrame, k: int = 20) -> DataFrame:
    """The k classes costing the fleet the most total time (a top-k report)."""
    ev = classed.join(hosts(collections).select("collection_id", "host"), "collection_id", "left")
    per = ev.groupBy("class_id").agg(
        F.min("fingerprint").alias("fingerprint"), F.sum("query_time_us").cast("bigint").alias("total_time_us"),
        F.count(F.lit(1)).alias("queries"), F.count_distinct("host").alias("servers"))
    total = per.select(F.sum("total_time_us").cast("double")).scalar()
    top = per.orderBy(F.desc_nulls_last("total_time_us"), "class_id").limit(k)
    w = Window.orderBy(F.desc_nulls_last("total_time_us"), "class_id")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "class_id", "fingerprint", "total_time_us", "queries",
        "servers", F.try_divide(F.col("total_time_us").cast("double"), total).alias("share"))
