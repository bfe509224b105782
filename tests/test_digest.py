"""Digest, exact percentiles, ranks, worklist, table references and samples."""

from __future__ import annotations

import random
from collections import defaultdict

import brute
import pytest
from helpers import rows
from pyspark.sql import functions as F

from querylens.operators import digest
from querylens.operators.quantiles import grouped_percentiles, magnitude_band
from querylens.plans import queries
from querylens.sources import slow_log
from querylens.tables import Landed


def test_percentiles_match_nearest_rank(spark):
    rnd = random.Random(5)
    data = []
    for g in range(6):
        n = [1, 2, 3, 50, 400, 1000][g]
        for _ in range(n):
            data.append((g, rnd.choice([rnd.randint(0, 10), rnd.randint(-(1 << 40), 1 << 40), None])))
    data += [(9, 5)] * 300 + [(9, 6)]  # a hot key with heavy ties
    data += [(None, v) for v in (3, -3, 1)] + [(8, None)]
    df = spark.createDataFrame(data, "g int, v long")
    probs = {"p50": 0.5, "p95": 0.95, "p99": 0.99, "p100": 1.0}
    got = {r.g: r for r in grouped_percentiles(df, ["g"], ["v"], probs).collect()}
    groups = defaultdict(list)
    for g, v in data:
        groups[g].append(v)
    for g, vals in groups.items():
        for name, p in probs.items():
            want = brute.nearest_rank(vals, p)
            assert getattr(got[g], f"v_{name}") == want


@pytest.fixture(scope="module")
def odd_events(spark, data_dir):
    t = Landed(spark, f"{data_dir}/odd")
    return digest.add_classes(slow_log.slow_events(t["slow_log_lines"], t["slow_log_rows"])).cache()


def test_digest_matches_brute_force(spark, odd_events):
    ev = rows(odd_events)
    groups = defaultdict(list)
    for e in ev:
        assert e["fingerprint"] == brute.fingerprint(e["sql_text"])
        groups[(e["collection_id"], e["class_id"])].append(e)
    got = {(r["collection_id"], r["class_id"]): r for r in rows(digest.query_digest(odd_events))}
    assert set(got) == set(groups)
    for key, es in groups.items():
        g = got[key]
        assert g["query_count"] == len(es)
        for m in digest.MEASURES:
            vals = [e[m] for e in es if e[m] is not None]
            assert g[f"{m}_sum"] == (sum(vals) if vals else None)
            assert g[f"{m}_median"] == brute.nearest_rank(vals, 0.5)
            assert g[f"{m}_p95"] == brute.nearest_rank(vals, 0.95)
        assert g["db_list"] == sorted({e["db"] for e in es if e["db"] is not None})
    by_coll = defaultdict(list)
    for g in got.values():
        by_coll[g["collection_id"]].append(g)
    for cs in by_coll.values():
        order = sorted(cs, key=lambda g: (-(g["query_time_us_sum"] or 0), g["class_id"]))
        assert [g["rank"] for g in order] == list(range(1, len(cs) + 1))
        assert abs(sum(g["time_share"] for g in cs) - 1.0) < 1e-9
    counts = defaultdict(int)
    for e in ev:
        counts[e["collection_id"]] += 1
    for c, n in counts.items():
        assert sum(g["query_count"] for g in by_coll[c]) == n


def test_fleet_digest_ranks_whole_fleet(spark, odd_events):
    fleet = rows(digest.fleet_query_digest(odd_events), ["rank"])
    assert [r["rank"] for r in fleet] == list(range(1, len(fleet) + 1))
    sums = [r["query_time_us_sum"] for r in fleet]
    assert sums == sorted(sums, reverse=True)
    assert sum(r["query_count"] for r in fleet) == odd_events.count()


def test_worklist_takes_slowest_statement(spark, odd_events):
    ev = rows(odd_events)
    best = {}
    for e in ev:
        k = (e["collection_id"], e["class_id"])
        key = (-(e["query_time_us"] if e["query_time_us"] is not None else -(1 << 62)),
               e["start_time"] is None, e["start_time"] or 0, e["sql_text"])
        if k not in best or key < best[k][0]:
            best[k] = (key, e)
    got = {(r["collection_id"], r["class_id"]): r for r in rows(digest.explain_worklist(odd_events))}
    assert set(got) == set(best)
    for k, (_, e) in best.items():
        assert got[k]["query_time_us"] == e["query_time_us"]
        assert got[k]["sql_text"] == e["sql_text"]


def test_table_references(spark):
    # Made-up statements for the test.
    data = [
        (1, "select a from orders o join customers c on c.id = o.cid", "shop"),
        (1, "select a from orders o join customers c on c.id = o.cid", "report"),
        (1, "update `ledger`.`accounts` set x = 1", None),
        (1, "select 1 from t1, t2 x, `t3` where t1.a = x.b", "db1"),
        (1, "insert into audit_log (a) values (1)", None),
    ]
    ev = spark.createDataFrame(data, "collection_id long, sql_text string, db string")
    refs = {r["table_name"] for r in rows(digest.table_references(digest.add_classes(ev)))}
    assert refs == {"`shop`.`orders`", "`shop`.`customers`", "`report`.`orders`", "`report`.`customers`",
                    "`ledger`.`accounts`", "`db1`.`t1`", "`db1`.`t2`", "`db1`.`t3`"}


def test_sample_is_seeded_and_within_class(spark, odd_events):
    a = rows(digest.class_examples_sample(odd_events, seed=3))
    b = rows(digest.class_examples_sample(odd_events, seed=3))
    assert sorted(map(str, a)) == sorted(map(str, b))
    sizes = defaultdict(int)
    for r in rows(odd_events):
        sizes[(r["collection_id"], r["class_id"])] += 1
    picked = defaultdict(int)
    for r in a:
        picked[(r["collection_id"], r["class_id"])] += 1
    assert all(picked[k] == min(5, n) for k, n in sizes.items())


def test_top_query_classes_is_a_top_k(spark, data_dir):
    top = rows(queries.top_query_classes(spark, f"{data_dir}/odd"), ["rank"])
    fleet = rows(queries.fleet_query_digest(spark, f"{data_dir}/odd"), ["rank"])
    assert [r["class_id"] for r in top] == [r["class_id"] for r in fleet][:20]


def test_magnitude_bands_keep_the_order(spark):
    rnd = random.Random(6)
    edges = [s * ((1 << k) + d) for k in range(62) for d in (-1, 0, 1) for s in (-1, 1)]
    values = sorted({*edges, *(rnd.randint(-(1 << 62), 1 << 62) for _ in range(2000)), -(1 << 63) + 1, (1 << 63) - 1})
    got = spark.createDataFrame([(v,) for v in values], "v long").select("v", magnitude_band(F.col("v")).alias("b")).orderBy("v").collect()
    assert all(a.b <= b.b for a, b in zip(got, got[1:]))


def test_index_candidates_join_plan_scans_with_class_time(spark):
    from querylens.operators import plan_text

    def plan(name, query, *scans):
        lines = [f"Query: {query}", "{"]
        for table, access, examined in scans:
            lines += [f'  "table_name": "{table}",', f'  "access_type": "{access}",', f'  "rows_examined_per_scan": {examined}']
        return [(1, name, k + 1, line) for k, line in enumerate([*lines, "}"])]

    plan_rows = [
        # two plans of one class (literals differ), each scanning `orders` in full
        *plan("explain_a.txt", "SELECT * FROM orders o JOIN users u ON u.id = o.uid WHERE o.x = 5", ("orders", "ALL", 900), ("users", "ref", 1)),
        *plan("explain_b.txt", "select * from orders o join users u on u.id = o.uid where o.x = 77", ("orders", "ALL", 1200)),
        # a plan with no full scan, and one whose class has no events in the collection
        *plan("explain_c.txt", "SELECT id FROM users WHERE id = 3", ("users", "ref", 1)),
        *plan("explain_d.txt", "SELECT * FROM audit", ("audit", "ALL", 5)),
        (1, "optimizer_trace_0001.txt", 1, '"expanded_query": "select 1"'),
    ]
    plan_rows.append(plan_rows[5])  # a repeated line
    plans = spark.createDataFrame(plan_rows, "collection_id long, file_name string, line_no long, line string")
    events = spark.createDataFrame([
        (1, "SELECT * FROM orders o JOIN users u ON u.id = o.uid WHERE o.x = 1", 100),
        (1, "SELECT * FROM orders o JOIN users u ON u.id = o.uid WHERE o.x = 2", None),
        (1, "SELECT * FROM orders o JOIN users u ON u.id = o.uid WHERE o.x = 3", 50),
        (1, "SELECT id FROM users WHERE id = 9", 7),
        (2, "SELECT * FROM audit", 3),
    ], "collection_id long, sql_text string, query_time_us long")
    got = rows(plan_text.index_candidates(plans, digest.add_classes(events), block_lines=2))
    cols = ("table_name", "plans", "max_rows_per_scan", "query_count", "query_time_us_sum", "rank")
    assert [tuple(r[c] for c in cols) for r in got] == [("orders", 2, 1200, 3, 150, 1)]
    assert got[0]["class_id"] == rows(digest.add_classes(events.where("query_time_us = 100")))[0]["class_id"]
