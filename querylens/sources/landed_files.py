"""Which files of a landed table are new since an earlier look at it.

Files are known by path, size and modification time, all of which a listing
gives; nothing is read. A file that was rewritten counts as new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.tables import SCHEMAS

FILES_SCHEMA = "path string, size bigint, modified timestamp"
IDENTITY = ["path", "size", "modified"]


def listed(spark: SparkSession, path: str) -> DataFrame:
    """(path, size, modified) of the data files at ``path``, a file or a folder of parts."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))


def read_files(spark: SparkSession, name: str, path: str, files: DataFrame) -> DataFrame:
    """The rows of table ``name`` that the given files of ``path`` hold."""
    paths = [r["path"] for r in files.select("path").toLocalIterator()]
    if not paths:
        return spark.createDataFrame([], SCHEMAS[name])
    reader = spark.read.schema(SCHEMAS[name])
    if any("=" in p.rsplit("/", 2)[-2] for p in paths):  # parts in folders named for a column's value
        reader = reader.option("basePath", path)
    return reader.parquet(*paths)
