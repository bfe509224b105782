"""What reached the review of what servers logged: files still missing lines, and stretches sent more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.operators.fleet import hosts

FILE = ["collection_id", "file_path"]
#: What tells a statement from others of the same server; database and file depend on where a copy of the log begins.
STATEMENT = ("source", "start_time", "user_name", "thread_id", "query_time_us", "lock_time_us", "rows_sent", "rows_examined")


def log_delivery_check(log_files: DataFrame, log_file_ends: DataFrame, slow_log_lines: DataFrame) -> DataFrame:
    """Per log file: lines and bytes that landed and that are missing, and whether it is complete, incomplete or open."""
    ends = log_file_ends.groupBy(*FILE).agg(F.max("last_line_no").alias("last_line_no"))
    sizes = log_files.groupBy(*FILE).agg(F.max("size_bytes").alias("size_bytes"))
    lines = slow_log_lines.select(*FILE, "line_no", (F.octet_length("line") + 1).alias("bytes")).dropDuplicates([*FILE, "line_no"])
    within = F.col("line_no") <= F.coalesce("last_line_no", "line_no")
    landed = lines.join(ends, FILE, "left").groupBy(*FILE).agg(
        F.count(F.lit(1)).alias("landed_lines"), F.count(F.when(within, 1)).alias("expected"),
        F.max("line_no").alias("highest"), F.sum("bytes").alias("landed_bytes"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    counted = sizes.join(ends, FILE, "full").join(landed, FILE, "full").select(
        *FILE, zero("landed_lines").alias("landed_lines"), "last_line_no",
        (F.coalesce("last_line_no", "highest", F.lit(0)) - zero("expected")).cast("bigint").alias("missing_lines"),
        zero("landed_bytes").alias("landed_bytes"),
        F.when(F.col("size_bytes").isNotNull(), F.greatest(F.col("size_bytes") - zero("landed_bytes"), F.lit(0))).alias("missing_bytes"))
    lacks = (F.col("missing_lines") > 0) | (F.coalesce("missing_bytes", F.lit(0)) > 0)
    return counted.withColumn("state", F.when(lacks, "incomplete").when(F.col("last_line_no").isNull(), "open").otherwise("complete"))


def server_class_history(classed: DataFrame, collections: DataFrame) -> DataFrame:
    """Statements per server, UTC day and class, counted once where collections hold the same stretch of log.

    Equal statements count as often as in the collection that holds most of them;
    ``repeats`` counts the others.
    """
    named = classed.where("start_time is not null").join(hosts(collections).select("collection_id", "host"), "collection_id")
    alike = ["host", "class_id", *STATEMENT, "text"]
    each = named.withColumn("text", F.sha2("sql_text", 256)).groupBy("collection_id", *alike).agg(F.count(F.lit(1)).alias("n"))
    once = each.groupBy(*alike).agg(F.max("n").alias("most"), F.sum("n").alias("n"))
    return once.groupBy("host", F.to_date("start_time").alias("day"), "class_id").agg(
        F.sum("most").alias("queries"), F.coalesce(F.sum(F.col("most") * F.col("query_time_us")), F.lit(0)).cast("bigint").alias("query_time_us"),
        F.sum(F.col("n") - F.col("most")).alias("repeats"))
