"""The stored event table after any sequence of runs equals one parse of all lines landed so far."""

from __future__ import annotations

import os
import random

import pytest
from helpers import rows

from querylens.sources import slow_log
from querylens.sources.event_store import EventStore
from querylens.tables import SCHEMAS, Landed


class Landing:
    """A landed table that grows by one part at a time."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.parts = spark, folder, 0

    def add(self, lines):
        frame = self.spark.createDataFrame(lines, SCHEMAS["slow_log_lines"]).coalesce(1)
        frame.write.mode("append").parquet(f"{self.folder}/slow_log_lines.parquet")

    def tables(self):
        return Landed(self.spark, self.folder)


def _same(store: EventStore, tables: Landed) -> None:
    order = ("collection_id", "file_path", "line_no")
    lines = tables["slow_log_lines"]
    assert rows(store.events(), order) == rows(slow_log.parse_slow_log(lines), order)
    structure = slow_log.log_structure(lines)
    last = {}
    for r in structure.select(*order, "prior_db").collect():
        last.setdefault((r.collection_id, r.file_path), []).append((r.line_no, r.prior_db or None))
    got = {(r["collection_id"], r["file_path"]): (r["lines"], r["last_line_no"], r["end_db"]) for r in rows(store.summary())}
    assert got == {k: (len(v), max(v)[0], max(v, key=lambda x: x[0])[1]) for k, v in last.items()}


def test_runs_over_growing_logs_equal_one_parse(spark, data_dir, scratch):
    source = spark.read.parquet(os.path.join(data_dir, "odd", "slow_log_lines.parquet")).where("line_no < 120")
    files = sorted({(r.collection_id, r.file_path) for r in source.select("collection_id", "file_path").distinct().collect()}, key=str)[:5]
    lines = [tuple(r) for r in source.collect() if (r.collection_id, r.file_path) in files]
    lines.sort(key=lambda r: (str(r[:2]), r[2]))
    pick = random.Random(4)
    late = pick.sample(lines, 3)
    cut = lambda r: r[2] // 37
    landing, store = Landing(spark, scratch), EventStore(spark, f"{scratch}/store", block_lines=7)
    for step in range(4):
        part = [r for r in lines if cut(r) == step and r not in late]
        if step == 2:
            part += late[:2] + pick.sample(lines[:40], 5)  # late lines, and some that land twice
        landing.add(part)
        assert store.update(landing.tables())
        assert not store.update(landing.tables())
        if step > 1:
            _same(store, landing.tables())


def _record(user, first, *statement, use=None):
    """Lines of one made-up log record, numbered from ``first``."""
    text = [f"# User@Host: {user}[{user}] @  [10.0.0.1]  Id: 7", "# Query_time: 1.5  Lock_time: 0.0 Rows_sent: 1  Rows_examined: 2",
            *([f"use {use};"] if use else []), "SET timestamp=1790000000;", *statement]
    return [(1, "a.log", first + k, line) for k, line in enumerate(text)]


def test_a_stopped_run_is_done_again_and_the_last_record_is_replaced(spark, scratch, monkeypatch):
    landing, store = Landing(spark, scratch), EventStore(spark, f"{scratch}/store")
    landing.add(_record("ann", 1, "select 1", use="shop"))
    store.update(landing.tables())
    assert [(r["sql_text"], r["db"]) for r in rows(store.events())] == [("select 1", "shop")]

    landing.add([(1, "a.log", 6, "from t;"), *_record("bob", 7, "select 2;"), (1, "b.log", 1, "stray")])
    real = slow_log.log_records
    monkeypatch.setattr(slow_log, "log_records", lambda s: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError, match="stopped"):
        store.update(landing.tables())
    monkeypatch.setattr(slow_log, "log_records", real)
    # A run that stopped while writing leaves folders that no reader takes.
    spark.read.parquet(f"{scratch}/store/events").drop("run").write.parquet(f"{scratch}/store/events/run=9000000000000000")
    store.update(landing.tables())
    assert [(r["line_no"], r["sql_text"], r["db"]) for r in rows(store.events(), ["line_no"])] == [
        (1, "select 1\nfrom t", "shop"), (7, "select 2", "shop")]
    assert {r["file_path"]: (r["lines"], r["events"], r["query_time_us"], r["end_db"]) for r in rows(store.summary())} == {
        "a.log": (10, 2, 3_000_000, "shop"), "b.log": (1, 0, 0, None)}
