"""The document tables and how their rows are told apart.

Operators of this subpackage take any DataFrame with a ``doc_id`` and a
``text`` column and ignore its other columns, whatever their names. Ids may be
null or repeated: a row is known by its id and a hash of its text, so rows with
one id and different texts stay apart, and repeated rows are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` (a parquet file or folder) of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def versioned(docs: DataFrame) -> DataFrame:
    """(doc_id, version, text): ``version`` tells rows with one id apart by their text."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.hash("text", "doc_id").alias("version"), "text")


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition between two tables that carry (doc_id, version)."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["version"] == right["version"])
