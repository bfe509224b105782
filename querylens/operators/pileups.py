"""Moments when slow statements piled up on a server.

Statements that ran at the same time, directly or through others, form a pile-up.
How many ran at any moment is a running sum of starts less ends. The sum runs
within hours and is carried over from hour to hour, so a busy server's log is not
read by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querylens.operators.sequence import BLOCK, carry_forward, with_block
from querylens.session import kept

SOURCE = ["collection_id", "source"]
HOUR_US = 3_600_000_000


def _moments(runs: DataFrame, block_us: int) -> DataFrame:
    """Each moment at which statements start or end, with the number running after it and the pile-up's start."""
    part = [*SOURCE, BLOCK]
    starts = runs.select(*SOURCE, F.col("start").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends"))
    ends = runs.select(*SOURCE, F.col("end").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))
    moments = with_block(starts.unionByName(ends).groupBy(*SOURCE, "at").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")), "at", block_us)
    change = F.col("starts") - F.col("ends")
    earlier = Window.partitionBy(*SOURCE).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy(*part).agg(F.sum(change).alias("change")).select(
        *part, F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    inside = Window.partitionBy(*part).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = moments.withColumn("inside", F.sum(change).over(inside)).join(carried, part).withColumn(
        "running", F.col("carried") + F.col("inside")).drop("carried", "inside")
    # All that ran before has ended, at this moment at the latest: a new pile-up begins.
    begins = F.when((F.col("starts") > 0) & (F.col("running") == F.col("starts")), F.col("at"))
    return carry_forward(counted, SOURCE, "at", {"began": begins})


def slow_pileups(classed: DataFrame, block_us: int = HOUR_US) -> DataFrame:
    """One row per group of two or more statements linked by running at the same time.

    Statements run from their start for their query time; one that starts when
    another ends does not overlap it. Text and table logs are kept apart, since a
    server may write a statement to both. Statements without a start or a time
    above 0 do not count.
    """
    # The log is parsed once; starts, ends and classes are then read from these few columns.
    runs = kept(classed.where("start_time is not null and query_time_us > 0").select(
        *SOURCE, "class_id", F.unix_micros("start_time").alias("start"), "query_time_us").withColumn(
        "end", F.col("start") + F.col("query_time_us")))
    moments = kept(_moments(runs, block_us))
    group = [*SOURCE, "began"]
    first = F.min(F.struct((-F.col("running")).alias("running"), "at"))
    piles = moments.groupBy(*group).agg(
        F.sum("starts").alias("queries"), first.alias("peak")).where("queries > 1")
    begun = moments.where("starts > 0").select(*SOURCE, F.col("at").alias("start"), "began")
    classes = (
        runs.groupBy(*SOURCE, "start", "class_id").agg(F.sum("query_time_us").alias("time"), F.max("query_time_us").alias("longest"))
        .join(begun, [*SOURCE, "start"]).groupBy(*group, "class_id")
        .agg(F.sum("time").alias("time"), F.max(F.col("start") + F.col("longest")).alias("ended"),
             F.min(F.struct("start", (-F.col("longest")).alias("longest"))).alias("first"))
        .groupBy(*group).agg(F.max("ended").alias("ended"), F.min(F.struct("first", "class_id"))["class_id"].alias("first_class_id"),
                             F.min(F.struct((-F.col("time")).alias("time"), "class_id"))["class_id"].alias("top_class_id")))
    return piles.join(classes, group).select(
        *SOURCE, F.timestamp_micros("began").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"),
        "queries", (-F.col("peak.running")).alias("peak"), F.timestamp_micros("peak.at").alias("peak_at"), "first_class_id", "top_class_id")
