"""Joins on a key that holds most rows spread over tasks and give the usual result."""

from __future__ import annotations

import pytest
from helpers import rows
from pyspark.sql import functions as F

from querylens.operators.skew import split_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_results_equal_a_plain_join(spark, scratch, how):
    spark.range(4000).selectExpr("id", "case when id % 3 = 0 then 'hot' when id % 5 = 0 then null else 'k' || id % 97 end as k").write.parquet(scratch + "/large")
    large = spark.read.parquet(scratch + "/large")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("none", 5)], "k string, v int")
    got, want = split_join(large, small, ["k"], how), large.join(small, ["k"], how)
    assert got.columns == want.columns
    assert sorted(map(str, rows(got))) == sorted(map(str, rows(want)))


def test_no_task_holds_a_frequent_key_alone(spark, scratch):
    spark.range(20_000).selectExpr("id", "if(id % 10 < 9, 0, id) as k").write.parquet(scratch + "/large")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.shuffle.partitions", "16")
        joined = split_join(spark.read.parquet(scratch + "/large"), spark.range(20_000).withColumnRenamed("id", "k"), ["k"])
        sizes = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id().alias("task")).count().collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 20_000 and sizes[-1] < 5 * 20_000 / 16
