"""Landed input tables and their explicit schemas.

A fleet lands one table per kind of data; every row carries the
``collection_id`` of the snapshot it belongs to. Tables are read with the
schemas below, never inferred, so a drifted export fails loudly at read time
instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "collections": _schema(
        ("collection_id", _L), ("server_host", _S), ("server_port", T.IntegerType()),
        ("collected_at", _TS), ("status", _S),
    ),
    "log_files": _schema(
        ("collection_id", _L), ("file_path", _S), ("size_bytes", _L), ("modified_at", _TS),
    ),
    "log_file_ends": _schema(
        ("collection_id", _L), ("file_path", _S), ("last_line_no", _L), ("closed_at", _TS),
    ),
    "slow_log_lines": _schema(
        ("collection_id", _L), ("file_path", _S), ("line_no", _L), ("line", _S),
    ),
    "slow_log_rows": _schema(
        ("collection_id", _L), ("start_time", _TS), ("user_host", _S), ("query_time", _S),
        ("lock_time", _S), ("rows_sent", _L), ("rows_examined", _L), ("db", _S),
        ("last_insert_id", _L), ("insert_id", _L), ("server_id", _L), ("sql_text", _S),
        ("thread_id", _L),
    ),
    "server_variables": _schema(
        ("collection_id", _L), ("variable_name", _S), ("variable_value", _S),
    ),
    "status_counters": _schema(
        ("collection_id", _L), ("variable_name", _S), ("variable_value", _S),
    ),
    "statement_counters": _schema(
        ("collection_id", _L), ("event_name", _S), ("count_star", T.DecimalType(20, 0)),
    ),
    "plan_lines": _schema(
        ("collection_id", _L), ("file_name", _S), ("line_no", _L), ("line", _S),
    ),
    "table_definitions": _schema(
        ("collection_id", _L), ("table_name", _S), ("ddl", _S),
    ),
    "cost_constants": _schema(
        ("collection_id", _L), ("cost_table", _S), ("engine_name", _S),
        ("device_type", T.IntegerType()), ("cost_name", _S), ("cost_value", T.DoubleType()),
        ("default_value", T.DoubleType()), ("last_update", _TS), ("comment", _S),
    ),
}


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail unless ``df`` has every column of table ``name`` with its type."""
    want = SCHEMAS[name]
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = [
        f"{f.name}: expected {f.dataType.simpleString()}, found "
        f"{have[f.name].simpleString() if f.name in have else 'nothing'}"
        for f in want.fields
        if have.get(f.name) != f.dataType
    ]
    if problems:
        raise ValueError(f"table {name} does not match its schema: " + "; ".join(problems))
    return df.select(*[f.name for f in want.fields])


def check_landed(landed: T.StructType, name: str) -> None:
    """Fail unless the landed files themselves hold every column of table ``name``.

    Types may differ only within whole numbers or within timestamps, as the
    column in a folder's name and the writer's time zone setting make them.
    """
    kind = lambda t: ("whole number" if isinstance(t, T.IntegralType) else
                      "timestamp" if isinstance(t, (T.TimestampType, T.TimestampNTZType)) else t.simpleString())
    have = {f.name: kind(f.dataType) for f in landed.fields}
    problems = [f"{f.name}: expected {kind(f.dataType)}, found {have.get(f.name, 'nothing')}"
                for f in SCHEMAS[name].fields if have.get(f.name) != kind(f.dataType)]
    if problems:
        raise ValueError(f"table {name} does not match its schema: " + "; ".join(problems))


class Landed:
    """Lazily opened landed tables under one root folder.

    ``Landed(spark, root)["slow_log_lines"]`` reads ``<root>/slow_log_lines.parquet``
    (a file or a folder of parquet parts, possibly partitioned by
    ``collection_id``) with its explicit schema.
    """

    def __init__(self, spark: SparkSession, root: str, layout: str = "{root}/{name}.parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return self.layout.format(root=self.root, name=name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            landed = self.spark.read.parquet(self.path(name)).schema
            check_landed(landed, name)
            self._cache[name] = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return self._cache[name]
