"""Unusual statement times against each query class's own history.

For every server, its latest collection is "new" and all earlier collections
are its history. Per (server, class) the history gives a robust baseline of
log query time: the median and the median absolute deviation (MAD), both exact
(from counted values). Each new statement then gets a robust z-score,
``(ln(1 + t) - median) / (1.4826 * MAD)``, and is flagged when its magnitude
exceeds ``threshold``. Classes with no history, or no spread in it, get no
score rather than an invented one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.operators.fleet import hosts, latest_per_server
from querylens.operators.quantiles import grouped_percentiles

SCALE = 1_000_000  # log-times are kept as integers of micro-units for the exact median


def slow_query_anomaly_scores(classed: DataFrame, collections: DataFrame, threshold: float = 3.5) -> DataFrame:
    ev = classed.where(F.col("query_time_us").isNotNull()).join(
        hosts(collections).select("collection_id", "host"), "collection_id")
    latest = latest_per_server(collections, ev.select("collection_id")).select(
        "collection_id", F.lit(True).alias("is_new"))
    ev = ev.join(latest, "collection_id", "left").withColumn("is_new", F.coalesce("is_new", F.lit(False)))
    ev = ev.withColumn("_lt", F.round(F.log1p(F.col("query_time_us").cast("double")) * SCALE).cast("bigint"))
    keys = ["host", "class_id"]
    hist = ev.where(~F.col("is_new"))
    med = grouped_percentiles(hist, keys, ["_lt"], {"med": 0.5}).withColumnRenamed("_lt_med", "_med")
    dev = hist.join(med, keys).withColumn("_dev", F.abs(F.col("_lt") - F.col("_med")))
    mad = grouped_percentiles(dev, keys, ["_dev"], {"mad": 0.5}).withColumnRenamed("_dev_mad", "_mad")
    counts = hist.groupBy(*keys).agg(F.count(F.lit(1)).alias("history_events"))
    base = med.join(mad, keys).join(counts, keys)
    scored = ev.where(F.col("is_new")).join(base, keys, "left")
    spread = F.col("_mad") * 1.4826
    score = F.when(spread > 0, (F.col("_lt") - F.col("_med")) / spread)
    return scored.select(
        "host", "collection_id", "class_id", "source", "file_path", "line_no", "start_time", "query_time_us",
        F.coalesce(F.col("history_events"), F.lit(0)).cast("bigint").alias("history_events"),
        F.round(F.expm1(F.col("_med") / SCALE)).cast("bigint").alias("baseline_median_us"),
        score.alias("score"),
        F.coalesce(F.abs(score) > threshold, F.lit(False)).alias("is_anomaly"),
    )
