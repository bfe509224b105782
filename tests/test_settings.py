"""Server profiles, health metrics, reports and their DuckDB statements."""

from __future__ import annotations

import duckdb
import pytest
from helpers import rows

from querylens.operators import metrics, servers
from querylens.plans import jobs, queries, sql
from querylens.tables import SCHEMAS

VERSIONS = {1: ("5.7.38-log", "5.7.38"), 2: ("8.0.29", "8.0.29"), 3: ("10.6.8-MariaDB", "10.6.8")}


def _variables(spark, extra=()):
    # Made-up settings for the test.
    data = []
    for cid, (v, iv) in VERSIONS.items():
        data += [(cid, "version", v), (cid, " INNODB_version\t", iv)]
    data += [(1, "show_compatibility_56", "1"), (1, "innodb_stats_persistent", "OFF"),
             (3, "innodb_stats_persistent", "off"), (3, "innodb_stats_traditional", "ON"),
             (2, "innodb_stats_persistent", "1"), (2, "innodb_stats_persistent_sample_pages", "20")]
    data += list(extra)
    return spark.createDataFrame(data, SCHEMAS["server_variables"])


def _metrics(spark, status, statements=()):
    prof = servers.with_profile(servers.settings_wide(_variables(spark)))
    st = spark.createDataFrame(status, SCHEMAS["status_counters"])
    ev = spark.createDataFrame([(c, n, v) for c, n, v in statements], SCHEMAS["statement_counters"])
    return {r["collection_id"]: r for r in rows(metrics.as_doubles(
        metrics.metric_hundredths(prof, metrics.counters_wide(st, ev))))}


def test_metrics_golden(spark):
    from decimal import Decimal

    # Made-up counters for the test.
    status = [
        (1, "Com_select", "900"), (1, "Qcache_hits", "100"), (1, "UPTIME", "400"),
        (1, "Com_insert", "200"), (1, "com_insert_select", "1"),
        (1, "Innodb_buffer_pool_reads", "1"), (1, "Innodb_buffer_pool_read_requests", "3"),
        (1, "Key_reads", "0"), (1, "Key_read_requests", "0"),
        (1, "Created_tmp_disk_tables", "1"), (1, "Created_tmp_tables", "3"),
        (2, "Uptime", "400"), (2, "Com_select", "5"), (2, "Qcache_hits", "not a number"),
        (3, "Uptime", "0"), (3, "Com_select", "9"),
    ]
    statements = [(2, "statement/sql/select", Decimal(900))]
    m = _metrics(spark, status, statements)
    assert m[1]["select_rate"] == 2.5 and m[1]["qchit_ratio"] == 10.0
    assert m[1]["insert_rate"] == 0.5
    assert m[1]["bufferpool_hit_ratio"] == 66.67 and m[1]["key_cache_hit_ratio"] == 100.0
    assert m[1]["tmp_tables_on_disk_perc"] == 33.0
    assert m[2]["select_rate"] == 2.25 and m[2]["qchit_ratio"] == 0.0
    assert m[3]["select_rate"] == 0.0 and m[3]["update_rate"] == 0.0


def test_tie_rounds_half_up(spark):
    # Made-up counters for the test: 201 / 200 = 1.005 sits exactly between two hundredths.
    m = _metrics(spark, [(1, "Com_insert", "200"), (1, "Com_insert_select", "1"), (1, "Uptime", "200")])
    assert m[1]["insert_rate"] == 1.01


def test_profile_and_reports(spark):
    v = _variables(spark, [(2, "optimizer_switch", "a=on, b = off,nope,=x,a=off")])
    prof = {r["collection_id"]: r for r in rows(servers.server_profile(v))}
    assert prof[1]["major_version"] == "5.7" and prof[3]["is_mariadb"] and not prof[2]["is_mariadb"]
    src = {r["collection_id"]: r["counter_source"] for r in rows(servers.counter_source(v))}
    assert src == {1: "information_schema", 2: "performance_schema", 3: "information_schema"}
    sw = rows(servers.optimizer_switch_report(v), ["position"])
    assert [(r["position"], r["name"], r["value"]) for r in sw] == [
        (0, "optimizer_switch", "a=on, b = off,nope,=x,a=off"), (1, "a", "on"), (2, "b", "off"), (3, "a", "off")]
    stats = {(r["collection_id"], r["position"]): r["value"] for r in rows(servers.stats_conf_report(v))}
    assert stats[(1, 1)] == "0" and (1, 9) not in stats and stats[(3, 9)] == "1" and (2, 9) not in stats
    sampling = {r["collection_id"]: (r["method"], r["pages"]) for r in rows(servers.stats_sampling(v))}
    assert sampling == {1: ("transient", None), 2: ("persistent", 20), 3: ("dynamic", None)}
    missing = {(r["collection_id"], r["variable_name"]) for r in rows(servers.missing_variables(v))}
    assert (2, "transaction_isolation") in missing and (1, "tx_isolation") in missing
    assert (3, "use_stat_tables") in missing and (2, "use_stat_tables") not in missing


SQL_QUERIES = {
    "server_profile": (queries.server_profile, sql.SERVER_PROFILE),
    "supported_servers": (queries.supported_servers, sql.SUPPORTED_SERVERS),
    "counter_source": (queries.counter_source, sql.COUNTER_SOURCE),
    "load_server_variables": (queries.load_server_variables, sql.LOAD_SERVER_VARIABLES),
    "health_metrics": (queries.health_metrics, sql.HEALTH_METRICS),
    "stats_sampling": (queries.stats_sampling, sql.STATS_SAMPLING),
    "slow_log_inventory": (queries.slow_log_inventory, sql.SLOW_LOG_INVENTORY),
    "cost_constant_overrides": (queries.cost_constant_overrides, sql.COST_CONSTANT_OVERRIDES),
    "load_plan_text": (queries.load_plan_text, sql.LOAD_PLAN_TEXT),
    "load_slow_log_table": (queries.load_slow_log_table, sql.LOAD_SLOW_LOG_TABLE),
    "fleet_version_census": (queries.fleet_version_census, sql.FLEET_VERSION_CENSUS),
    "missing_variables": (queries.missing_variables, sql.MISSING_VARIABLES),
    "stats_conf_report": (queries.stats_conf_report, sql.STATS_CONF_REPORT),
    "slow_log_settings": (queries.slow_log_settings, sql.SLOW_LOG_SETTINGS),
    "cost_model_report": (queries.cost_model_report, sql.COST_MODEL_REPORT),
    "load_counters": (queries.load_counters, sql.LOAD_COUNTERS),
    "counter_validation": (queries.counter_validation, sql.COUNTER_VALIDATION),
    "quoted_literals": (queries.quoted_literals, sql.QUOTED_LITERALS),
    "condition_literals": (queries.condition_literals, sql.CONDITION_LITERALS),
    "literal_dictionary": (queries.literal_dictionary, sql.LITERAL_DICTIONARY),
    "literal_shapes": (queries.literal_shapes, sql.LITERAL_SHAPES),
    "literal_shape_census": (queries.literal_shape_census, sql.LITERAL_SHAPE_CENSUS),
    "server_restarts_in_logs": (queries.server_restarts_in_logs, sql.SERVER_RESTARTS_IN_LOGS),
    "full_scan_plan_tables": (queries.full_scan_plan_tables, sql.FULL_SCAN_PLAN_TABLES),
    "config_drift": (queries.config_drift, sql.CONFIG_DRIFT),
    "optimizer_flag_drift": (queries.optimizer_flag_drift, sql.OPTIMIZER_FLAG_DRIFT),
    "config_changes": (queries.config_changes, sql.CONFIG_CHANGES),
    "parse_slow_log_text": (queries.parse_slow_log_text, sql.PARSE_SLOW_LOG_TEXT),
    "slow_events_unified": (queries.slow_events_unified, sql.SLOW_EVENTS_UNIFIED),
    "hourly_slow_load": (queries.hourly_slow_load, sql.HOURLY_SLOW_LOAD),
    "empty_digests": (queries.empty_digests, sql.EMPTY_DIGESTS),
    "below_threshold_events": (queries.below_threshold_events, sql.BELOW_THRESHOLD_EVENTS),
    "optimizer_switch_report": (queries.optimizer_switch_report, sql.OPTIMIZER_SWITCH_REPORT),
    "general_info_report": (queries.general_info_report, sql.GENERAL_INFO_REPORT),
    "metric_outliers": (queries.metric_outliers, sql.METRIC_OUTLIERS),
    "slow_log_quarantine": (queries.slow_log_quarantine, sql.SLOW_LOG_QUARANTINE),
    "issues_report": (queries.issues_report, sql.ISSUES_REPORT),
    "settings_report_job": (jobs.settings_report_job, sql.SETTINGS_REPORT_JOB),
    "fingerprint_queries": (queries.fingerprint_queries, sql.FINGERPRINT_QUERIES),
    "query_digest": (queries.query_digest, sql.QUERY_DIGEST),
    "fleet_query_digest": (queries.fleet_query_digest, sql.FLEET_QUERY_DIGEST),
    "query_time_histogram": (queries.query_time_histogram, sql.QUERY_TIME_HISTOGRAM),
    "lock_bound_classes": (queries.lock_bound_classes, sql.LOCK_BOUND_CLASSES),
    "user_breakdown": (queries.user_breakdown, sql.USER_BREAKDOWN),
    "wasteful_scan_classes": (queries.wasteful_scan_classes, sql.WASTEFUL_SCAN_CLASSES),
    "class_by_server": (queries.class_by_server, sql.CLASS_BY_SERVER),
    "top_query_classes": (queries.top_query_classes, sql.TOP_QUERY_CLASSES),
    "approx_heavy_classes": (queries.approx_heavy_classes, sql.APPROX_HEAVY_CLASSES),
    "class_daily_trend": (queries.class_daily_trend, sql.CLASS_DAILY_TREND),
    "explain_worklist": (queries.explain_worklist, sql.EXPLAIN_WORKLIST),
    "approx_class_percentiles": (queries.approx_class_percentiles, sql.APPROX_CLASS_PERCENTILES),
    "new_query_classes": (queries.new_query_classes, sql.NEW_QUERY_CLASSES),
    "regressed_query_classes": (queries.regressed_query_classes, sql.REGRESSED_QUERY_CLASSES),
    "collection_summary": (queries.collection_summary, sql.COLLECTION_SUMMARY),
    "approx_distinct_classes": (queries.approx_distinct_classes, sql.APPROX_DISTINCT_CLASSES),
    "table_references": (queries.table_references, sql.TABLE_REFERENCES),
    "schema_info": (queries.schema_info, sql.SCHEMA_INFO),
    "missing_table_definitions": (queries.missing_table_definitions, sql.MISSING_TABLE_DEFINITIONS),
    "hot_tables": (queries.hot_tables, sql.HOT_TABLES),
    "slow_log_digest_job": (jobs.slow_log_digest_job, sql.SLOW_LOG_DIGEST_JOB),
    "server_class_history": (queries.server_class_history, sql.SERVER_CLASS_HISTORY),
    "log_delivery_check": (jobs.log_delivery_check, sql.LOG_DELIVERY_CHECK),
    "index_candidates": (queries.index_candidates, sql.INDEX_CANDIDATES),
}
TABLES = ("collections", "log_files", "log_file_ends", "slow_log_lines", "slow_log_rows", "server_variables", "status_counters",
          "statement_counters", "plan_lines", "table_definitions", "cost_constants")


def _norm(value):
    if hasattr(value, "tzinfo") and value is not None and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    return value


def _row_key(r):
    return tuple((x is None, str(x)) for x in r)


@pytest.mark.parametrize("name", sorted(SQL_QUERIES))
@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_query_matches_duckdb(spark, data_dir, name, sample):
    fn, statement = SQL_QUERIES[name]
    root = f"{data_dir}/{sample}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    df = fn(spark, root)
    want = con.execute(statement).fetchall()
    cols = [d[0] for d in con.description]
    assert cols == df.columns
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    want = [tuple(_norm(x) for x in r) for r in want]
    assert sorted(got, key=_row_key) == sorted(want, key=_row_key)


def test_table_schemas_are_explicit(spark, data_dir):
    from querylens.tables import Landed

    for t in TABLES:
        assert Landed(spark, f"{data_dir}/sf0.001")[t].schema == SCHEMAS[t]
