"""Plans, table definitions, settings and pile-ups on small rows. All statements and names are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from querylens.functions.fingerprint import class_id, fingerprint
from querylens.operators import changes, fleet, plan_text
from querylens.operators.pileups import slow_pileups
from pyspark.sql import functions as F

PLAN = """junk
Query: select a
  from t where b = {n}
{{
  "query_cost": "{cost}"
  "query_cost": "99999"
  "table_name": "t", "access_type": "ref"
  "access_type": "{access}"
}}"""


def _collections(spark):
    day = lambda k: datetime(2026, 1, k, tzinfo=timezone.utc)
    return spark.createDataFrame([(1, " Host", 3306, day(1), "ok"), (2, "host", 3306, day(2), "ok"), (3, "HOST", 3306, day(3), "ok")],
                                 "collection_id bigint, server_host string, server_port int, collected_at timestamp, status string")


def _plans(spark, plans):
    rows = [(c, f, k, line) for c, f, text in plans for k, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows + rows[:3], "collection_id bigint, file_name string, line_no bigint, line string")


def test_plans_over_several_lines_have_the_class_of_their_statement(spark):
    lines = _plans(spark, [(1, "a", PLAN.format(n=1, cost="10.5", access="ALL")), (3, "b", PLAN.format(n=22, cost="7", access="range")),
                           (2, "no plan", "nothing"), (2, "no body", "Query: select 1")])
    events = spark.createDataFrame([(1, "select a from t where b = 7", 30), (1, "select a from t where b = 8", 12), (1, "select 2", 5)],
                                   "collection_id bigint, sql_text string, query_time_us bigint")
    classed = events.withColumn("class_id", class_id(fingerprint(F.col("sql_text"))))
    row, = plan_text.plan_cost_by_class(lines, classed).collect()
    assert (row.plans, row.query_cost, row.queries, row.avg_time_us, row.us_per_cost, row.factor, row.rank) == (1, 10.5, 2, 21.0, 2.0, 1.0, 1)
    change, = changes.plan_changes(_collections(spark), lines).collect()
    assert tuple(change) == ("host", 3, 1, row.class_id, "t", "ALL", "range")


def test_a_cost_of_nothing_has_no_rank(spark):
    lines = _plans(spark, [(1, str(k), f'Query: select a{k}x\n{{\n"query_cost": "{k}"') for k in range(4)])
    events = spark.createDataFrame([(1, f"select a{k}x", 60) for k in range(4)], "collection_id bigint, sql_text string, query_time_us bigint")
    got = plan_text.plan_cost_by_class(lines, events.withColumn("class_id", class_id(fingerprint(F.col("sql_text"))))).collect()
    assert {(r.query_cost, r.us_per_cost, r.factor, r["rank"]) for r in got} == {
        (0, None, None, None), (1, 60, 2, 1), (2, 30, 1, 3), (3, 20, 20 / 30, 2)}


def test_definitions_are_compared_by_element(spark):
    old = "CREATE TABLE `t` (\n  `a` int,\n  `b` int,\n  PRIMARY KEY (`a`),\n  KEY `k` (`b`)\n) ENGINE=InnoDB AUTO_INCREMENT=5 COMMENT='x'"
    new = "CREATE TABLE `t` (\n  `b` int,\n  `a` bigint,\n  PRIMARY KEY (`a`,`b`)\n) ENGINE=InnoDB AUTO_INCREMENT=77 COMMENT='x'\nPARTITION BY KEY (a)"
    defs = spark.createDataFrame([(1, "t", old), (1, "t", old), (2, "t", "CREATE VIEW t"), (3, "t", new), (3, "u", new)],
                                 "collection_id bigint, table_name string, ddl string")
    got = {tuple(r) for r in changes.schema_changes(_collections(spark), defs).collect()}
    assert got == {
        ("host", 3, 1, "t", "`a`", "`a` int", "`a` bigint"), ("host", 3, 1, "t", "KEY `k`", "KEY `k` (`b`)", None),
        ("host", 3, 1, "t", "PRIMARY KEY", "PRIMARY KEY (`a`)", "PRIMARY KEY (`a`,`b`)"),
        ("host", 3, 1, "t", "options", ") ENGINE=InnoDB COMMENT='x'", ") ENGINE=InnoDB COMMENT='x'\nPARTITION BY KEY (a)")}


def test_settings_are_compared_within_a_version(spark):
    names = fleet.METRIC_REPORT_ORDER
    metrics = spark.createDataFrame([(k, *[float(k)] * len(names)) for k in range(12)], f"collection_id bigint, {', '.join(f'`{m}` double' for m in names)}")
    profile = spark.createDataFrame([(k, "8.0") for k in range(11)] + [(11, None)], "collection_id bigint, major_version string")
    values = [(k, "flush", "ON" if k < 5 else "0") for k in range(12)] + [(k, "same", "x") for k in range(12)] + [
        (k, "optimizer_switch", f"mrr={'on' if k else 'off'},x=on") for k in range(12)]
    got = fleet.setting_impact(spark.createDataFrame(values, "collection_id bigint, variable_name string, variable_value string"), metrics, profile)
    assert {(r.name, r.value, r.collections, r.median_value, r.spread) for r in got.collect()} == {
        ("flush", "1", 5, 2.0, 5.0), ("flush", "0", 6, 7.0, 5.0), ("optimizer_switch.mrr", "off", 1, 0.0, None), ("optimizer_switch.mrr", "on", 10, 5.0, None)}
    assert got.count() == 4 * len(names)


def test_pileups_match_a_plain_sweep(spark):
    pick, start = random.Random(3), datetime(2026, 1, 1, tzinfo=timezone.utc)
    events = [(pick.randrange(2), pick.choice(["file", "table"]), pick.choice("ABC"), pick.randrange(3000), pick.choice([0, 1, 5, 20, 90])) for _ in range(400)]
    rows = [(c, s, k, start + timedelta(microseconds=at), t) for c, s, k, at, t in events] + [(0, "file", "A", None, 5), (0, "file", "A", start, None)]
    want, groups = set(), defaultdict(list)
    for c, s, k, at, t in events:
        if t:
            groups[c, s].append((at, at + t, k))
    for key, runs in groups.items():
        piles, reach = [], -1
        for run in sorted(runs):
            piles[-1].append(run) if run[0] < reach else piles.append([run])
            reach = max(reach, run[1])
        for pile in piles:
            if len(pile) > 1:
                running = {at: sum(a <= at < b for a, b, _ in pile) for at, _, _ in pile}
                peak = max(running.values())
                total = defaultdict(int)
                for a, b, k in pile:
                    total[k] += b - a
                want.add((*key, min(pile)[0], max(b for _, b, _ in pile), len(pile), peak, min(t for t, n in running.items() if n == peak),
                          min(pile, key=lambda x: (x[0], x[0] - x[1], x[2]))[2], min(total, key=lambda k: (-total[k], k))))
    classed = spark.createDataFrame(rows, "collection_id bigint, source string, class_id string, start_time timestamp, query_time_us bigint")
    micros = lambda c: (F.unix_micros(c) - int(start.timestamp()) * 1_000_000).alias(c)
    got = slow_pileups(classed, block_us=100).select("collection_id", "source", micros("started_at"), micros("ended_at"), "queries", "peak",
                                                     micros("peak_at"), "first_class_id", "top_class_id")
    assert {tuple(r) for r in got.collect()} == want and len(want) > 20


def test_the_change_report_holds_every_change(spark):
    row = lambda names, *values: spark.createDataFrame([("h", 2, 1, *values)], f"host string, collection_id bigint, previous_collection_id bigint, {names}")
    report = changes.change_report(
        row("name string, old_value string, new_value string", "s", "1", None), row("table_name string, element string, old_definition string, new_definition string", "t", "`a`", None, "`a` int"),
        row("class_id string, table_name string, old_access string, new_access string", "C", "t", "ref", "ALL"), row("class_id string, queries bigint", "D", 7),
        row("class_id string, old_p95 bigint, new_p95 bigint, ratio double", "E", 10, 20, 2.0))
    assert {tuple(r)[3:] for r in report.collect()} == {
        ("setting", "s", "1", None), ("definition", "t `a`", None, "`a` int"), ("plan", "C t", "ref", "ALL"), ("new_class", "D", None, "7"), ("slower_class", "E", "10", "20")}


def test_compared_values_are_never_broadcast(spark):
    collections = spark.range(3).selectExpr(
        "id as collection_id", "'db1' as server_host", "3306 as server_port", "timestamp'2026-09-01' + make_interval(0, 0, 0, id) as collected_at", "'ok' as status")
    definitions = spark.range(3).selectExpr("id as collection_id", "'t' as table_name", "'options' as element", "'' || id as value")
    found = changes.changes_since_previous(collections, definitions, "table_name", "element")
    assert found._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") >= 2
    assert found.count() == 2
