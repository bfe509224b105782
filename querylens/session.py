"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock (log timestamps are UTC), AQE for
# runtime coalescing and skew splitting, and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "querylens",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory).
    Only a single-machine session (``local[...]`` master) with neither set gets
    a fresh folder of its own; on a cluster the setting is required, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    base = tempfile.mkdtemp(prefix="querylens-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its lineage cut.

    An eager checkpoint runs one job to count and a second to write the files;
    caching first lets the second read the first's result instead of
    recomputing it. The cache is released once the files exist.
    """
    checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to a fresh table in the shared checkpoint folder, and read from there.

    For large tables: unlike a checkpoint, it needs no copy in the cache, and each
    later use reads only the columns that it needs.
    """
    path = work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_kept: ContextVar[list[DataFrame] | None] = ContextVar("kept", default=None)


def kept(df: DataFrame) -> DataFrame:
    """``df`` cached on memory and disk, until the :func:`releasing` block around it ends."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    if (inside := _kept.get()) is not None:
        inside.append(cached)
    return cached


@contextmanager
def releasing() -> Iterator[None]:
    """Release everything :func:`kept` in this block when it ends; for jobs that write their results."""
    found: list[DataFrame] = []
    before = _kept.set(found)
    try:
        yield
    finally:
        _kept.reset(before)
        for df in found:
            df.unpersist()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/querylens/{name}-{uuid.uuid4().hex[:12]}"
