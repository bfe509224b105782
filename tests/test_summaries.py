"""Stored daily summaries answer months within their bounds."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from helpers import rows

from querylens.operators import digest, summaries
from querylens.plans import jobs, queries


def _check(found: list[dict], events: list[dict]) -> None:
    groups = defaultdict(list)
    for e in events:
        if e["start_time"]:
            groups[e["start_time"].date().replace(day=1), e["class_id"]].append(e)
    assert {(r["month"], r["class_id"]) for r in found} == set(groups) and len(found) == len(groups)
    for r in found:
        own = groups[r["month"], r["class_id"]]
        times = [e["query_time_us"] for e in own if e["query_time_us"] is not None]
        assert (r["days"], r["queries"], r["timed"], r["query_time_us"]) == (len({e["start_time"].date() for e in own}), len(own), len(times), sum(times))
        users = len({e["user_name"] for e in own} - {None})
        assert r["users_est"] == users if users < 100 else abs(r["users_est"] - users) <= 0.05 * users
        for name, p in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            if not times:
                assert r[name] is None
                continue
            assert sum(t <= r[name] for t in times) >= (p - 0.01) * len(times)
            assert sum(t < r[name] for t in times) <= (p + 0.01) * len(times)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_months_come_from_stored_days(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    events = digest.add_classes(queries.slow_events_unified(spark, root)).select("class_id", "start_time", "query_time_us", "user_name")
    _check(rows(jobs.stored_class_summaries(spark, root)), rows(events))


def test_large_classes_and_many_users(spark):
    events = spark.range(300_000).selectExpr(
        "'c' || id % 2 as class_id", "timestamp'2026-09-29 23:00:00' + make_interval(0, 0, 0, 0, id % 71) as start_time",
        "if(id % 10 = 0, null, (id * 7919) % 100003 * (id % 2)) as query_time_us", "'u' || id % 40000 as user_name")
    _check(rows(summaries.monthly(summaries.daily(events))), rows(events))
