"""Joins that stay even when a few keys hold a large share of the rows.

A shuffle sends every row of one key to one task. Here the keys with more rows
than a task's fair share are measured first. Their rows are dealt to as many
tasks as they need, and only their partners are copied to each of those tasks.
There are never more such keys than tasks, so the list of them is broadcast.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES, SHARE = "_copies", "_share"


def frequent_keys(counts: DataFrame, keys: list[str], rows: str, tasks: int) -> DataFrame:
    """``keys`` and ``_copies``, the tasks that each key needs, for keys over a task's fair share.

    ``counts`` has one row per key with its number of rows in ``rows``. The result
    has fewer rows than there are tasks.
    """
    total = counts.agg(F.sum(rows)).first()[0] or 0
    fair = max(1, -(-total // tasks))
    return counts.where(F.col(rows) > fair).select(*keys, F.ceil(F.col(rows) / F.lit(fair)).cast("int").alias(COPIES))


def split_join(large: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
               counts: DataFrame | None = None, rows: str = "rows") -> DataFrame:
    """Join ``large`` with ``small`` on ``keys``, with frequent keys of ``large`` split over tasks.

    ``how`` is any join type that keeps or drops rows of ``large`` only (inner, left,
    left_semi, left_anti). Null keys match nothing, and are spread as well.
    ``large`` should come from files or a checkpoint: it is read once more to count
    its keys, unless ``counts`` (keys and ``rows``) is given, and a repeated task
    must meet its rows in the same order.
    """
    tasks = int(large.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if counts is None:
        counts = large.groupBy(*keys).agg(F.count(F.lit(1)).alias(rows))
    frequent = F.broadcast(frequent_keys(counts, keys, rows, tasks).select(*[F.col(k).alias(f"_hot_{k}") for k in keys], COPIES))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_hot_{k}")) for k in keys))
    extra = [f"_hot_{k}" for k in keys]
    dealt = large.join(frequent, same, "left").withColumn(
        SHARE, F.coalesce(F.pmod(F.monotonically_increasing_id(), F.col(COPIES)), F.lit(0)).cast("int")).drop(COPIES, *extra)
    copied = small.join(frequent, same, "left").withColumn(
        SHARE, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(COPIES), F.lit(1)) - 1))).drop(COPIES, *extra)
    return dealt.join(copied, [*keys, SHARE], how).drop(SHARE)
