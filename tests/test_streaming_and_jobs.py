"""Streaming ingest with restarts, running totals, writers and incremental runs."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from helpers import rows

from querylens.operators import digest
from querylens.plans import jobs, queries
from querylens.sources import slow_log
from querylens.tables import SCHEMAS, Landed

EVENT_KEY = ["collection_id", "file_path", "line_no"]


def _split_lines(src: str, out: str, parts: int) -> list[str]:
    """Write a landed line table as several files, interleaved so lines arrive out of order."""
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        idx = list(range(i, n, parts))
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


def _events_equal(a, b):
    cols = list(slow_log.EVENT_COLUMNS)
    key = {tuple(r[c] for c in EVENT_KEY): tuple(r[c] for c in cols) for r in rows(a.select(*cols))}
    want = {tuple(r[c] for c in EVENT_KEY): tuple(r[c] for c in cols) for r in rows(b.select(*cols))}
    assert len(key) == a.count()
    assert key == want


def test_bundle_never_holds_raw_statements(spark, data_dir, scratch):
    out = jobs.review_bundle_publish(spark, f"{data_dir}/sf0.001", scratch)
    parts = {x["part"] for x in rows(out)}
    assert "explain_worklist" not in parts and "mask_plan_literals" in parts
    for part in os.listdir(scratch):
        cols = spark.read.parquet(os.path.join(scratch, part)).columns
        assert "sql_text" not in cols and "db_list" not in cols


def _land(source: str, root: str, ids: list[int], part: str) -> None:
    """Land the rows of some collections as one more part of every table."""
    for name in SCHEMAS:
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        os.makedirs(f"{root}/{name}.parquet", exist_ok=True)
        pq.write_table(table.filter(pc.is_in(table["collection_id"], pa.array(ids))), f"{root}/{name}.parquet/{part}.parquet")


def test_incremental_runs_equal_one_clean_run(spark, data_dir, scratch, monkeypatch):
    source, root = f"{data_dir}/sf0.001", f"{scratch}/landed"
    ids = sorted({x["collection_id"] for x in rows(Landed(spark, source)["collections"])})
    _land(source, root, ids[::2], "first")
    jobs.incremental_review(spark, root, f"{scratch}/state")
    _land(source, root, ids[1::2], "second")

    real = jobs.review_outputs  # the second run stops after some of its outputs
    monkeypatch.setattr(jobs, "review_outputs", lambda r: dict(list(real(r).items())[:3]) | {"broken": ("no such format", r.profile)})
    with pytest.raises(Exception, match="no such format"):
        jobs.incremental_review(spark, root, f"{scratch}/state")
    monkeypatch.setattr(jobs, "review_outputs", real)
    states = rows(jobs.incremental_review(spark, root, f"{scratch}/state"), ["collection_id"])
    assert [x["collection_id"] for x in states] == ids

    clean = jobs.Review(spark, root)
    for name, (form, want) in real(clean).items():
        got = jobs.incremental_outputs(spark, f"{scratch}/state", name, form)
        if form == "json":
            got, want = (x.select("collection_id", "class_id", "query_count", "rank") for x in (got, want))
        assert sorted(map(str, rows(got.select(*want.columns)))) == sorted(map(str, rows(want))), name

    # Nothing landed since: a listing answers, without reading a table.
    monkeypatch.setattr(jobs.landed_files, "read_files", None)
    assert rows(jobs.incremental_review(spark, root, f"{scratch}/state"), ["collection_id"]) == states


def test_reviews_keep_only_what_their_outputs_need(spark, data_dir):
    full = jobs.Review(spark, f"{data_dir}/sf0.001")
    slim, timed = (jobs.Review(spark, f"{data_dir}/sf0.001") for _ in range(2))
    assert "sql_text" not in slim.without_statements().records.columns
    assert sorted(map(str, rows(slim.issues))) == sorted(map(str, rows(full.issues)))
    assert timed.with_times_only().classed.columns == ["collection_id", "class_id", "query_time_us"]
    assert sorted(map(str, rows(timed.summary()))) == sorted(map(str, rows(full.summary())))


def test_the_review_sheet_stores_classes_instead_of_texts(spark, data_dir, monkeypatch):
    kept = []
    monkeypatch.setattr(jobs, "stored", lambda df, store=jobs.stored: kept.append(df.columns) or store(df))
    jobs.query_review_sheet(spark, f"{data_dir}/sf0.001")
    assert kept and not any("sql_text" in columns for columns in kept)
    full, slim = jobs.Review(spark, f"{data_dir}/sf0.001"), jobs.Review(spark, f"{data_dir}/sf0.001").with_classes_only()
    for table in ("digest", "table_refs", "issues"):
        assert sorted(map(str, rows(getattr(slim, table)))) == sorted(map(str, rows(getattr(full, table))))


def test_kept_events_have_only_the_columns_asked_for(spark, data_dir):
    events = queries.classed_events_of(Landed(spark, f"{data_dir}/sf0.001"), "start_time")
    assert events.columns == ["collection_id", "start_time", "fingerprint", "class_id"]
    events.unpersist()
