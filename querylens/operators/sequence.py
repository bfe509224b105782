"""Carry values forward along an ordered sequence without one task per key.

Many log questions are "what was the last X before this line?": the record a
line belongs to, the database chosen by the latest ``use`` statement, whether a
file has seen a record yet. A window over the whole file answers that, but puts
every line of a file into one task, and one server's log can hold a large share
of all lines. Here the window runs only within fixed blocks of the order column.
One row per block (its last non-NULL values) then carries state across block
borders through a second, tiny window, and a join on the block key merges the
two. Window partitions are bounded by the block size whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"


def with_block(df: DataFrame, order: str, block_size: int) -> DataFrame:
    """Add the block key (``order`` div ``block_size``)."""
    return df.withColumn(BLOCK, F.floor(F.col(order) / F.lit(block_size)).cast("long"))


def carry_forward(df: DataFrame, keys: list[str], order: str, values: dict[str, Column]) -> DataFrame:
    """Add, for each name in ``values``, the last non-NULL value of its expression
    at or before the row (by ``order``) within ``keys``.

    ``df`` must have the block column of :func:`with_block`; partitioning it by
    ``keys`` plus the block first lets the window reuse that partitioning.
    """
    part = [*keys, BLOCK]
    staged = df
    for name, expr in values.items():
        staged = staged.withColumn(f"_src_{name}", expr)
    inside = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = staged
    for name in values:
        local = local.withColumn(f"_in_{name}", F.last(f"_src_{name}", ignorenulls=True).over(inside))

    tails = staged.groupBy(*part).agg(*[
        F.max(F.when(F.col(f"_src_{n}").isNotNull(),
                     F.struct(F.col(order).alias("o"), F.col(f"_src_{n}").alias("v"))))["v"].alias(f"_tail_{n}")
        for n in values
    ])
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select(*part, *[
        F.last(f"_tail_{n}", ignorenulls=True).over(before).alias(f"_prev_{n}") for n in values
    ])
    # An equi-join on the block key keeps the rows where the window left them
    # (partitioned by keys and block): the small carried side is broadcast or
    # shuffled to them, never the other way round.
    out = local.join(carried, part, "left")
    for name in values:
        out = out.withColumn(name, F.coalesce(F.col(f"_in_{name}"), F.col(f"_prev_{name}")))
    drop = [f"_{p}_{n}" for n in values for p in ("src", "in", "prev")]
    return out.drop(*drop)
