"""Server health metrics from status and statement counters.

Both counter tables are folded into one row per collection with a single
conditional aggregation (one shuffle, combined map-side). Rates and ratios are
computed in exact hundredths (see :func:`r2_hundredths`) and exposed as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querylens.functions.numbers import D38, hundredths_text, r2_hundredths, whole_number
from querylens.functions.text import clean_name

# Status counters read by the metrics (lower-case), and statement kinds.
STATUS_COUNTERS = (
    "uptime", "qcache_hits", "com_select", "com_insert", "com_insert_select", "com_delete",
    "com_delete_multi", "com_update", "com_update_multi", "innodb_buffer_pool_reads",
    "innodb_buffer_pool_read_requests", "key_reads", "key_read_requests", "innodb_log_waits",
    "sort_merge_passes", "created_tmp_disk_tables", "created_tmp_tables",
)
STATEMENT_KINDS = ("select", "insert", "insert_select", "delete", "delete_multi", "update", "update_multi")
# Metric names in the order of the general report.
METRIC_REPORT_ORDER = (
    "bufferpool_hit_ratio", "key_cache_hit_ratio", "idb_log_waits_per_sec",
    "sort_merge_passes_per_sec", "tmp_tables_on_disk_perc", "select_rate", "insert_rate",
    "delete_rate", "update_rate", "qchit_ratio",
)


def counters_wide(status_counters: DataFrame, statement_counters: DataFrame) -> DataFrame:
    """One row per collection: summed status counters and statement counts.

    Identical input rows count once; rows of one clean name add up; values that
    are not whole numbers are skipped.
    """
    status = status_counters.distinct().select(
        "collection_id",
        F.concat(F.lit("s:"), clean_name(F.col("variable_name"))).alias("_name"),
        whole_number(F.col("variable_value")).cast("decimal(20,0)").alias("_value"),
    )
    stmt = statement_counters.distinct().select(
        "collection_id",
        F.concat(F.lit("e:"), clean_name(F.col("event_name"))).alias("_name"),
        F.col("count_star").cast("decimal(20,0)").alias("_value"),
    )
    wanted = [f"s:{n}" for n in STATUS_COUNTERS] + [f"e:statement/sql/{k}" for k in STATEMENT_KINDS]
    both = status.unionByName(stmt).where(F.col("_name").isin(wanted))
    aggs = [F.sum(F.when(F.col("_name") == f"s:{n}", F.col("_value"))).cast(D38).alias(n)
            for n in STATUS_COUNTERS]
    aggs += [F.sum(F.when(F.col("_name") == f"e:statement/sql/{k}", F.col("_value"))).cast(D38)
             .alias(f"stmt_{k}") for k in STATEMENT_KINDS]
    return both.groupBy("collection_id").agg(*aggs)


def metric_hundredths(profile: DataFrame, counters: DataFrame) -> DataFrame:
    """Per collection of ``profile``: each metric in exact hundredths (DECIMAL(38,0))."""
    df = profile.select("collection_id", "counter_source").join(counters, "collection_id", "left")
    zero = F.lit(0).cast(D38)

    def c(name: str) -> Column:
        return F.coalesce(F.col(name), zero)

    ps = F.col("counter_source") == "performance_schema"

    def stmt(kind: str) -> Column:
        return F.when(ps, c(f"stmt_{kind}")).otherwise(c(f"com_{kind}"))

    uptime = c("uptime")
    selects = stmt("select") + c("qcache_hits")

    # Numerators and denominators first, as named columns, so each exact
    # rounding below works on column references instead of repeating the
    # whole counter expression.
    parts = {
        "bufferpool_hit_ratio": (F.lit(100) * (c("innodb_buffer_pool_read_requests") - c("innodb_buffer_pool_reads")),
                                 c("innodb_buffer_pool_read_requests")),
        "key_cache_hit_ratio": (F.lit(100) * (c("key_read_requests") - c("key_reads")), c("key_read_requests")),
        "idb_log_waits_per_sec": (c("innodb_log_waits"), uptime),
        "sort_merge_passes_per_sec": (c("sort_merge_passes"), uptime),
        "tmp_tables_on_disk_perc": (c("created_tmp_disk_tables"), c("created_tmp_tables")),
        "select_rate": (selects, uptime),
        "insert_rate": (stmt("insert") + stmt("insert_select"), uptime),
        "delete_rate": (stmt("delete") + stmt("delete_multi"), uptime),
        "update_rate": (stmt("update") + stmt("update_multi"), uptime),
        "qchit_ratio": (c("qcache_hits"), selects),
    }
    staged = df.select("collection_id", *[
        e.cast(D38).alias(f"{k}__{i}") for k, pair in parts.items() for i, e in enumerate(pair)])

    def r2(k: str) -> Column:
        return r2_hundredths(F.col(f"{k}__0"), F.col(f"{k}__1"))

    def ratio(k: str) -> Column:
        return F.when(F.col(f"{k}__1") == 0, F.lit(10000).cast(D38)).otherwise(r2(k))

    out = {
        "bufferpool_hit_ratio": ratio("bufferpool_hit_ratio"),
        "key_cache_hit_ratio": ratio("key_cache_hit_ratio"),
        "tmp_tables_on_disk_perc": r2("tmp_tables_on_disk_perc") * 100,
        "qchit_ratio": r2("qchit_ratio") * 100,
    }
    return staged.select("collection_id", *[
        out.get(m, r2(m)).cast(D38).alias(m) for m in METRIC_REPORT_ORDER])


def as_doubles(hundredths: DataFrame) -> DataFrame:
    return hundredths.select(
        "collection_id", *[(F.col(m).cast("double") / 100).alias(m) for m in METRIC_REPORT_ORDER])


def as_texts(hundredths: DataFrame) -> DataFrame:
    return hundredths.select(
        "collection_id", *[hundredths_text(F.col(m)).alias(f"{m}_text") for m in METRIC_REPORT_ORDER])
