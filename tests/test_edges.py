"""Rows that once were lost or damaged at the edges of the review.

All log lines, statements and names are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from helpers import rows
from pyspark.sql import functions as F

from querylens.functions.fingerprint import fingerprint
from querylens.operators import digest
from querylens.operators.graph import connected_components
from querylens.plans import jobs
from querylens.tables import SCHEMAS, Landed

LINES = "collection_id bigint, file_path string, line_no bigint, line string"


def test_components_follow_long_chains(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(150)], "src bigint, dst bigint")
    nodes = spark.range(151).select(F.col("id").alias("node"))
    assert {r.component for r in connected_components(chain, nodes).collect()} == {0}


def test_backticked_names_keep_their_quotes_and_dots(spark):
    texts = ["select `it's` from t where a = 5 and b = 'x'", "select `it's` from t where a = 6 and b = 'y z'",
             "select 1 from `my.table` join `shop`.`v.two` on x = '`'", "select 1 from shop.items"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, t string").select("id", fingerprint(F.col("t")).alias("fp"))
    got = [r.fp for r in df.orderBy("id").collect()]
    assert got[0] == got[1] == "select `it's` from t where a = ? and b = ?"
    qualified, bare = digest.split_names(digest.referenced_names(F.col("fp")))
    names = [(r.q, r.b) for r in df.orderBy("id").select(qualified.alias("q"), bare.alias("b")).collect()]
    assert names[2] == (["`shop`.`v.two`"], ["my.table"]) and names[3] == (["`shop`.`items`"], [])


def test_a_renamed_column_fails_on_reading(spark, scratch):
    df = spark.createDataFrame([], SCHEMAS["log_files"]).withColumnRenamed("size_bytes", "size")
    df.write.parquet(f"{scratch}/log_files.parquet")
    with pytest.raises(ValueError, match="size_bytes"):
        Landed(spark, scratch)["log_files"]


def test_a_fleet_without_passing_collections_publishes_nothing(spark, data_dir, scratch):
    for name in SCHEMAS:
        table = Landed(spark, f"{data_dir}/sf0.001")[name]
        (table.withColumn("status", F.lit("failed")) if name == "collections" else table.limit(0)).write.parquet(f"{scratch}/{name}.parquet")
    assert sum(r["rows"] for r in rows(jobs.review_bundle_publish(spark, scratch))) == 0
