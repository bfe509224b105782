"""Facts read from EXPLAIN output: which tables plans scan in full, and for which classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from querylens.functions.fingerprint import class_id, fingerprint
from querylens.operators.sequence import BLOCK, carry_forward, with_block

_TABLE = r'"table_name":\s*"([^"]*)"'
_FULL_SCAN = '"access_type": "ALL"'
_ACCESS = r'"access_type":\s*"([^"]*)"'
_COST = r'"query_cost":\s*"([0-9]+(?:\.[0-9]*)?)"'
_ROWS = r'"rows_examined_per_scan":\s*([0-9]+)'
# Begins the statement that a plan file explains; a line with only '{' ends it.
_QUERY = "Query: "
_BODY = r"^\s*\{\s*$"


def _table_spans(plan_lines: DataFrame, block_lines: int) -> DataFrame:
    """Plan lines with the ``span`` (start, table) of the ``"table_name"`` line at or before them.

    The span is carried forward block by block, so no plan file needs one task.
    """
    keys = ["collection_id", "file_name"]
    lines = with_block(plan_lines.dropDuplicates([*keys, "line_no"]), "line_no", block_lines)
    lines = lines.repartition(*keys, BLOCK)
    table = F.regexp_extract(F.col("line"), _TABLE, 1)
    opened = F.when(F.col("line").rlike(_TABLE), F.struct(F.col("line_no").alias("start"), table.alias("table")))
    return carry_forward(lines, keys, "line_no", {"span": opened}).where(F.col("span").isNotNull())


def full_scan_spans(plan_lines: DataFrame, block_lines: int = 1 << 16) -> DataFrame:
    """One row per table span of a plan file that is read with access type ALL.

    A ``"table_name"`` line opens a span that lasts until the next one.
    Columns: collection_id, file_name, table_name, rows (examined per scan).
    """
    keys = ["collection_id", "file_name"]
    rows = F.regexp_extract(F.col("line"), _ROWS, 1)
    later = F.col("line_no") > F.col("span.start")
    per_span = _table_spans(plan_lines, block_lines).groupBy(*keys, "span").agg(
        F.max(later & F.col("line").contains(_FULL_SCAN)).alias("full"),
        F.max(F.when(rows != "", rows.try_cast("bigint"))).alias("rows"),
    )
    return per_span.where("full").select(*keys, F.col("span.table").alias("table_name"), "rows")


def full_scan_plan_tables(plan_lines: DataFrame, block_lines: int = 1 << 16) -> DataFrame:
    """Tables read with access type ALL, per collection, with the largest rows per scan."""
    return (
        full_scan_spans(plan_lines, block_lines)
        .groupBy("collection_id", "table_name")
        .agg(F.count_distinct("file_name").alias("plans"), F.max("rows").alias("max_rows_per_scan"))
    )


def plan_statements(plan_lines: DataFrame) -> DataFrame:
    """(collection_id, file_name, class_id, body_at, query_cost) of every plan file.

    A plan is a file with a line that begins ``Query: ``. Its statement runs from
    there, over several lines if need be, to the line that opens the plan's body
    (``body_at``, NULL without one). The cost is the first one named in the body.
    Only the lines of the statement itself are gathered, never a whole file.
    """
    keys = ["collection_id", "file_name"]
    lines = plan_lines.dropDuplicates([*keys, "line_no"])
    begins = lines.where(F.col("line").startswith(_QUERY)).groupBy(*keys).agg(F.min("line_no").alias("query_at"))
    bodies = lines.where(F.col("line").rlike(_BODY)).join(begins, keys).where("line_no > query_at").groupBy(*keys).agg(
        F.min("line_no").alias("body_at"))
    inside = F.col("body_at").isNull() | (F.col("line_no") < F.col("body_at"))
    cost = F.regexp_extract("line", _COST, 1)
    found = lines.join(begins, keys).where("line_no >= query_at").join(bodies, keys, "left").groupBy(*keys, "body_at").agg(
        F.collect_list(F.when(inside, F.struct("line_no", "line"))).alias("statement"),
        F.min(F.when(~inside & (cost != ""), F.struct("line_no", cost.cast("double").alias("cost"))))["cost"].alias("query_cost"))
    text = F.array_join(F.transform(F.array_sort("statement"), lambda x: x["line"]), "\n")
    return found.select(*keys, class_id(fingerprint(F.substring(text, len(_QUERY) + 1, 2**31 - 1))).alias("class_id"), "body_at", "query_cost")


def plan_accesses(plan_lines: DataFrame, block_lines: int = 1 << 16) -> DataFrame:
    """(collection_id, class_id, table_name, access): how each class's plans read each table.

    ``access`` joins the different access types by commas. A class whose plans name
    none still has a row, without a table.
    """
    keys = ["collection_id", "file_name"]
    plans = plan_statements(plan_lines)
    kind = F.regexp_extract("line", _ACCESS, 1)
    read = (
        _table_spans(plan_lines, block_lines).where(F.col("line").rlike(_ACCESS) & (F.col("line_no") > F.col("span.start")))
        .join(plans, keys).where(F.col("span.start") >= F.col("body_at"))
        .groupBy("collection_id", "class_id", F.col("span.table").alias("table_name"))
        .agg(F.array_join(F.array_sort(F.collect_set(kind)), ",").alias("access")))
    return read.unionByName(plans.select("collection_id", "class_id").distinct(), allowMissingColumns=True)


def plan_cost_by_class(plan_lines: DataFrame, classed: DataFrame) -> DataFrame:
    """Per collection and class: the optimizer's mean cost next to the mean measured time.

    ``us_per_cost`` is the time that a unit of cost took, ``factor`` sets it against
    the collection's median class, and ``rank`` puts the classes first whose cost
    misleads most, either way. Classes with a mean of 0 are left out of all three.
    Windows hold one row per class of a collection.
    """
    keys = ["collection_id", "class_id"]
    costs = plan_statements(plan_lines).where("query_cost is not null").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("plans"), F.avg("query_cost").alias("query_cost"))
    times = classed.where("query_time_us is not null").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("queries"), F.avg("query_time_us").alias("avg_time_us"))
    ratio = F.when((F.col("query_cost") != 0) & (F.col("avg_time_us") != 0), F.col("avg_time_us") / F.col("query_cost"))
    both = costs.join(times, keys).withColumn("us_per_cost", ratio)
    median = both.groupBy("collection_id").agg(F.expr("percentile_disc(0.5) within group (order by us_per_cost)").alias("_median"))
    out = both.join(median, "collection_id").withColumn("factor", F.col("us_per_cost") / F.col("_median"))
    order = Window.partitionBy("collection_id").orderBy(F.greatest(F.col("factor"), 1 / F.col("factor")).desc_nulls_last(), "class_id")
    return out.select(*keys, "plans", "query_cost", "queries", "avg_time_us", "us_per_cost", "factor",
                      F.when(F.col("factor").isNotNull(), F.row_number().over(order)).alias("rank"))


def index_candidates(plan_lines: DataFrame, classed: DataFrame, block_lines: int = 1 << 16) -> DataFrame:
    """Per collection, class and table: full scans in the class's plans, next to the class's time.

    A table that the plan of an expensive class reads in full is the first place
    to look for a missing index. The class time is aggregated from the events
    (map-side combined) before the join, so only one row per (collection, class)
    meets the plan rows. ``rank`` orders a collection's candidates by the class
    time (largest first); its window holds one row per explained class and
    full-scan table of that collection, not its events.
    """
    keys = ["collection_id", "class_id"]
    time = classed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("query_count"),
        F.sum("query_time_us").cast("bigint").alias("query_time_us_sum"),
    )
    scans = full_scan_spans(plan_lines, block_lines).join(
        plan_statements(plan_lines).select("collection_id", "file_name", "class_id"), ["collection_id", "file_name"])
    per_table = scans.groupBy(*keys, "table_name").agg(
        F.count_distinct("file_name").alias("plans"), F.max("rows").alias("max_rows_per_scan"))
    out = per_table.join(time, keys)
    order = Window.partitionBy("collection_id").orderBy(
        F.col("query_time_us_sum").desc_nulls_last(), "class_id", "table_name")
    return out.select(*keys, "table_name", "plans", "max_rows_per_scan", "query_count", "query_time_us_sum",
                      F.row_number().over(order).alias("rank"))
