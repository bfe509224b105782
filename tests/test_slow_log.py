"""Slow-log parsing, quarantine, restarts and table-form typing."""

from __future__ import annotations

import datetime as dt

import brute
import pytest
from helpers import rows

from querylens.sources import slow_log
from querylens.tables import SCHEMAS, Landed

# A made-up log file for the test: banner, records with and without "# Time:"
# and "use", a Schema header, a restart banner mid-file, an administrator
# command, a record without timing and a truncated last record.
LOG = [
    "/usr/sbin/mysqld, Version: 8.0.36 (MySQL Community Server - GPL). started with:",
    "Tcp port: 3306  Unix socket: /var/run/mysqld/mysqld.sock",
    "Time                 Id Command    Argument",
    "# Time: 2026-11-03T08:12:44.123456Z",
    "# User@Host: app[app] @  [10.0.0.1]  Id:    42",
    "# Query_time: 1.500000  Lock_time: 0.000100 Rows_sent: 3  Rows_examined: 300 Thread_id: 42",
    "use shop;",
    "SET timestamp=1793700000;",
    "SELECT *",
    "FROM orders WHERE id = 7;",
    "# User@Host: etl[etl] @  [10.0.0.2]  Id:    43",
    "# Query_time: 0.250000  Lock_time: 0.000000 Rows_sent: 0  Rows_examined: 1",
    "SET timestamp=1793700001;",
    "UPDATE t SET a = 'x;y' WHERE b = 2;",
    "# User@Host: ro[ro] @  [10.0.0.3]  Id:    44",
    "# Thread_id: 44  Schema: billing  QC_hit: No",
    "# Query_time: 2.000001  Lock_time: 0.5 Rows_sent: 1  Rows_examined: 9",
    "SET timestamp=1793700002;",
    "SELECT 1;",
    "/usr/sbin/mysqld, Version: 8.0.37 (MySQL Community Server - GPL). started with:",
    "Tcp port: 3306  Unix socket: /var/run/mysqld/mysqld.sock",
    "Time                 Id Command    Argument",
    "# User@Host: app[app] @  [10.0.0.1]  Id:    45",
    "# Query_time: 0.100000  Lock_time: 0.000000 Rows_sent: 0  Rows_examined: 0",
    "SET timestamp=1793700003;",
    "# administrator command: Quit;",
    "# User@Host: app[app] @  [10.0.0.1]  Id:    46",
    "SET timestamp=1793700004;",
    "SELECT 2;",
    "# User@Host: app[app] @  [10.0.0.1]  Id:    47",
    "# Query_time: 0.100000  Lock_time: 0.000000 Rows_sent: 0  Rows_examined: 0",
    "SET timestamp=1793700005;",
]


def _lines(spark, extra=()):
    data = [(7, "/log/a.log", i + 1, line) for i, line in enumerate(LOG)]
    data += [(7, "/log/a.log", 6, LOG[5])]  # an exact copy of a line
    data += [(8, "/log/b.log", 1, "garbage before any record"), (8, "/log/b.log", 2, "# Time: 261103  8:12:44")]
    data += list(extra)
    return spark.createDataFrame(data, SCHEMAS["slow_log_lines"])


@pytest.mark.parametrize("block", [slow_log.BLOCK_LINES, 3])
def test_parse_crafted_log(spark, block):
    got = rows(slow_log.parse_slow_log(_lines(spark), block), ["line_no"])
    assert [r["line_no"] for r in got] == [5, 11, 15, 23]
    first, second, third, admin = got
    assert first["sql_text"] == "SELECT *\nFROM orders WHERE id = 7"
    assert first["db"] == "shop" and second["db"] == "shop"
    assert first["query_time_us"] == 1_500_000 and first["lock_time_us"] == 100
    assert first["user_name"] == "app" and first["thread_id"] == 42
    assert first["start_time"].timestamp() == 1793700000
    assert third["db"] == "billing" and third["query_time_us"] == 2_000_001 and third["lock_time_us"] == 500_000
    assert second["sql_text"] == "UPDATE t SET a = 'x;y' WHERE b = 2"
    assert admin["sql_text"] == "administrator command: Quit" and admin["db"] is None


def test_quarantine_and_restarts(spark):
    q = rows(slow_log.slow_log_quarantine(_lines(spark), 4), ["collection_id", "line_no"])
    assert [(r["collection_id"], r["line_no"], r["reason"], r["line_count"]) for r in q] == [
        (7, 27, "no_timing", 3), (7, 30, "no_statement", 3), (8, 1, "stray_text", 1)]
    r = rows(slow_log.server_restarts(_lines(spark), 5))
    assert [(x["line_no"], x["banner_version"]) for x in r] == [(20, "8.0.37")]


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
def test_parse_matches_brute_force(spark, data_dir, sample):
    lines = Landed(spark, f"{data_dir}/{sample}")["slow_log_lines"]
    expected = {(e["collection_id"], e["file_path"], e["line_no"]): e
                for e in brute.parse_lines([tuple(r) for r in lines.collect()])}
    for block in (slow_log.BLOCK_LINES, 97):
        got = {(r["collection_id"], r["file_path"], r["line_no"]): r for r in rows(slow_log.parse_slow_log(lines, block))}
        assert set(got) == set(expected)
        for k, e in expected.items():
            g = got[k]
            for c in ("user_name", "thread_id", "query_time_us", "lock_time_us", "rows_sent", "rows_examined",
                      "db", "sql_text"):
                assert g[c] == e[c], (k, c)
            assert (g["start_time"] is None) == (e["start_time"] is None)


def test_record_split_across_file_splits(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    base = slow_log.parse_slow_log(Landed(spark, path)["slow_log_lines"]).count()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        again = slow_log.parse_slow_log(Landed(spark, path)["slow_log_lines"]).count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert again == base


def test_table_form_typing(spark):
    cols = SCHEMAS["slow_log_rows"]
    ts = dt.datetime(2026, 11, 3, 8, 0, tzinfo=dt.timezone.utc)
    # Made-up rows for the test, one of them an exact copy.
    data = [
        (1, ts, "app[app] @ [1.2.3.4]", "00:00:01.500000", "00:00:00.000010", 1, 2, "", 0, 0, 9, "SELECT 1", 5),
        (1, ts, "app[app] @ [1.2.3.4]", "00:00:01.500000", "00:00:00.000010", 1, 2, "", 0, 0, 9, "SELECT 1", 5),
        (1, ts, "nobracket", "100:00:00.000001", "bad", 1, 2, "shop", 0, 0, 9, "SELECT ü", 6),
    ]
    got = rows(slow_log.load_slow_log_table(spark.createDataFrame(data, cols)), ["thread_id"])
    assert len(got) == 2
    assert got[0]["user_name"] == "app" and got[0]["db"] is None and got[0]["query_time_us"] == 1_500_000
    assert got[1]["user_name"] == "nobracket" and got[1]["query_time_us"] == 360_000_000_001
    assert got[1]["lock_time_us"] is None and got[1]["sql_text"] == "SELECT ü"


def test_parse_reads_lines_without_caching_them(spark):
    spark.catalog.clearCache()
    parsed = slow_log.parse_slow_log(_lines(spark), 3)
    assert "InMemoryRelation" not in parsed._jdf.queryExecution().withCachedData().toString()


def test_header_that_quotes_a_banner_stays_in_its_record(spark):
    # A made-up header line that holds the words of a server banner.
    log = ["# User@Host: app[app] @  [10.0.0.1]  Id:    1", "# Query_time: 1.000000  Lock_time: 0.0 Rows_sent: 1  Rows_examined: 1",
           "# note, Version: 8 started with: nothing", "SET timestamp=1793700000;", "SELECT 1;"]
    lines = spark.createDataFrame([(1, "/log/c.log", i + 1, line) for i, line in enumerate(log)], SCHEMAS["slow_log_lines"])
    for block in (2, 3, 100):
        assert [(r["line_no"], r["sql_text"]) for r in rows(slow_log.parse_slow_log(lines, block))] == [(1, "SELECT 1")]
