"""Named review queries over a folder of landed tables.

Each function takes a SparkSession and the folder holding the landed tables
(``collections``, ``slow_log_lines``, ``server_variables`` and so on, see
:mod:`querylens.tables`) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querylens.operators import metrics, servers
from querylens.tables import Landed


def _t(spark: SparkSession, root: str) -> Landed:
    return Landed(spark, root)


# ---------------------------------------------------------------- settings path

def server_profile(spark: SparkSession, root: str) -> DataFrame:
    """Version texts, major version and MariaDB flag per collection."""
    return servers.server_profile(_t(spark, root)["server_variables"])


def supported_servers(spark: SparkSession, root: str) -> DataFrame:
    """Whether each collection's major version is one the review supports."""
    return servers.supported_servers(_t(spark, root)["server_variables"])


def counter_source(spark: SparkSession, root: str) -> DataFrame:
    """performance_schema or information_schema statement counters per collection."""
    return servers.counter_source(_t(spark, root)["server_variables"])


def missing_variables(spark: SparkSession, root: str) -> DataFrame:
    """Required settings a collection lacks (errors) and optional ones (warnings)."""
    return servers.missing_variables(_t(spark, root)["server_variables"])


def load_server_variables(spark: SparkSession, root: str) -> DataFrame:
    """Settings with clean names, one value per collection and name."""
    return servers.load_server_variables(_t(spark, root)["server_variables"])


def health_metrics_hundredths(t: Landed) -> DataFrame:
    profile = servers.with_profile(servers.settings_wide(t["server_variables"]))
    counters = metrics.counters_wide(t["status_counters"], t["statement_counters"])
    return metrics.metric_hundredths(profile, counters)


def health_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The ten health metrics per collection, in the dialect its version calls for."""
    return metrics.as_doubles(health_metrics_hundredths(_t(spark, root)))


def general_info_report(spark: SparkSession, root: str) -> DataFrame:
    """22 name-value rows per collection: versions, health metrics and key settings."""
    t = _t(spark, root)
    profile = servers.with_profile(servers.settings_wide(t["server_variables"]))
    counters = metrics.counters_wide(t["status_counters"], t["statement_counters"])
    texts = metrics.as_texts(metrics.metric_hundredths(profile, counters))
    return servers.general_info_rows(profile.join(texts, "collection_id", "left"))


def stats_conf_report(spark: SparkSession, root: str) -> DataFrame:
    """InnoDB statistics settings per collection."""
    return servers.stats_conf_report(_t(spark, root)["server_variables"])


def optimizer_switch_report(spark: SparkSession, root: str) -> DataFrame:
    """The raw optimizer switch and one row per flag."""
    return servers.optimizer_switch_report(_t(spark, root)["server_variables"])


def slow_log_settings(spark: SparkSession, root: str) -> DataFrame:
    """How each collection's slow log is configured."""
    return servers.slow_log_settings(_t(spark, root)["server_variables"])


def stats_sampling(spark: SparkSession, root: str) -> DataFrame:
    """How InnoDB samples pages for statistics, and how many."""
    return servers.stats_sampling(_t(spark, root)["server_variables"])


def cost_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Optimizer cost constants chosen by server flavor."""
    t = _t(spark, root)
    return servers.cost_model_report(t["server_variables"], t["cost_constants"])


# ------------------------------------------------------------------ digest path

def classed_events_of(t: Landed, *columns: str) -> DataFrame:
    """Classed statements without their texts, persisted for reuse within a job.

    Given ``columns``, only these are read from the logs and kept, besides the collection and class.
    """
    from pyspark import StorageLevel

    from querylens.operators import digest
    from querylens.sources import slow_log

    events = slow_log.slow_events(t["slow_log_lines"], t["slow_log_rows"])
    if columns:
        events = events.select("collection_id", "sql_text", *columns)
    return digest.add_classes(events).drop("sql_text").persist(StorageLevel.MEMORY_AND_DISK)


def parse_slow_log_text(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per well-formed record of the text slow logs."""
    from querylens.sources import slow_log

    return slow_log.parse_slow_log(_t(spark, root)["slow_log_lines"])


def slow_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records and stray text of the text logs that cannot become statements."""
    from querylens.sources import slow_log

    return slow_log.slow_log_quarantine(_t(spark, root)["slow_log_lines"])


def server_restarts_in_logs(spark: SparkSession, root: str) -> DataFrame:
    """Restart banners inside slow-log files, with the version they name."""
    from querylens.sources import slow_log

    return slow_log.server_restarts(_t(spark, root)["slow_log_lines"])


def load_slow_log_table(spark: SparkSession, root: str) -> DataFrame:
    """Table-form slow log rows typed like parsed records."""
    from querylens.sources import slow_log

    return slow_log.load_slow_log_table(_t(spark, root)["slow_log_rows"])


def slow_events_unified(spark: SparkSession, root: str) -> DataFrame:
    """Text-log and table-log statements as one event table."""
    from querylens.sources import slow_log

    t = _t(spark, root)
    return slow_log.slow_events(t["slow_log_lines"], t["slow_log_rows"])


def fingerprint_queries(spark: SparkSession, root: str) -> DataFrame:
    """Every slow statement with its fingerprint and class id."""
    from querylens.operators import digest

    return digest.fingerprint_rows(slow_events_unified(spark, root))


def query_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per collection and query class: counts, time range and distribution statistics."""
    from querylens.operators import digest

    return digest.query_digest(classed_events_of(_t(spark, root), "start_time", "db", *digest.MEASURES))


def fleet_query_digest(spark: SparkSession, root: str) -> DataFrame:
    """Query classes ranked by the time they cost the whole fleet."""
    from querylens.operators import digest

    return digest.fleet_query_digest(classed_events_of(_t(spark, root), "start_time", *digest.MEASURES))


def empty_digests(spark: SparkSession, root: str) -> DataFrame:
    """Collections whose logs gave no statement at all."""
    from querylens.operators import digest

    t = _t(spark, root)
    return digest.empty_digests(t["collections"], slow_events_unified(spark, root))


def explain_worklist(spark: SparkSession, root: str) -> DataFrame:
    """The slowest statement of each class, to run EXPLAIN on (private: raw literals)."""
    from querylens.operators import digest

    return digest.explain_worklist(digest.add_classes(slow_events_unified(spark, root)))


def table_references(spark: SparkSession, root: str) -> DataFrame:
    """Tables behind each collection's slow statements, with their schema command."""
    from querylens.operators import digest

    return digest.table_references(classed_events_of(_t(spark, root)))


def schema_info(spark: SparkSession, root: str) -> DataFrame:
    """Referenced tables with their stored definitions and the defer advice."""
    from querylens.operators import digest

    t = _t(spark, root)
    refs = digest.table_references(classed_events_of(t))
    return digest.schema_info(refs, t["table_definitions"], t["server_variables"])


def missing_table_definitions(spark: SparkSession, root: str) -> DataFrame:
    """Used tables without a definition, and definitions no statement uses."""
    from querylens.operators import digest

    t = _t(spark, root)
    return digest.missing_table_definitions(digest.table_references(classed_events_of(t)), t["table_definitions"])


def class_examples_sample(spark: SparkSession, root: str) -> DataFrame:
    """Up to five random example statements per collection and class (private)."""
    from querylens.operators import digest

    return digest.class_examples_sample(digest.add_classes(slow_events_unified(spark, root)))


# ----------------------------------------------------------------- masking path

def load_plan_text(spark: SparkSession, root: str) -> DataFrame:
    """Plan and trace lines per file, without the empty line after a final newline."""
    from querylens.operators import masking

    return masking.load_plan_text(_t(spark, root)["plan_lines"])


def quoted_literals(spark: SparkSession, root: str) -> DataFrame:
    """Single-quoted literals of plan and trace lines."""
    from querylens.operators import masking

    return masking.quoted_literals(_t(spark, root)["plan_lines"])


def condition_literals(spark: SparkSession, root: str) -> DataFrame:
    """Double-quoted literals in condition, query and message payloads."""
    from querylens.operators import masking

    return masking.condition_literals(_t(spark, root)["plan_lines"])


def literal_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct literal value with its shape."""
    from querylens.operators import masking

    return masking.literal_shapes(_t(spark, root)["plan_lines"])


def literal_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Each collection's literal values with their shapes."""
    from querylens.operators import masking

    return masking.literal_dictionary(_t(spark, root)["plan_lines"])


def mask_plan_literals(spark: SparkSession, root: str) -> DataFrame:
    """Plan lines with every dictionary value replaced by its shape."""
    from querylens.operators import masking

    return masking.mask_plan_literals(_t(spark, root)["plan_lines"])


def masking_leak_check(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary values that still occur in masked lines (empty when masking holds)."""
    from querylens.operators import masking

    return masking.masking_leak_check(_t(spark, root)["plan_lines"])


def literal_shape_census(spark: SparkSession, root: str) -> DataFrame:
    """Literal occurrences per collection and shape."""
    from querylens.operators import masking

    return masking.literal_shape_census(_t(spark, root)["plan_lines"])


def full_scan_plan_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables that plans read in full, with the largest rows per scan."""
    from querylens.operators import plan_text

    return plan_text.full_scan_plan_tables(_t(spark, root)["plan_lines"])


def index_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Tables that the plans of slow query classes read in full, ranked by the class time."""
    from querylens.operators import plan_text

    from querylens.operators import digest
    from querylens.sources import slow_log

    t = _t(spark, root)
    # Only the class and time of each event are needed: not persisting the
    # events lets the projection reach the log scans.
    events = slow_log.slow_events(t["slow_log_lines"], t["slow_log_rows"])
    classed = digest.add_classes(events.select("collection_id", "sql_text", "query_time_us"))
    return plan_text.index_candidates(t["plan_lines"], classed)


def plan_cost_by_class(spark: SparkSession, root: str) -> DataFrame:
    """The optimizer's cost of each query class against its measured time."""
    from querylens.operators import plan_text

    return plan_text.plan_cost_by_class(_t(spark, root)["plan_lines"], classed_columns(spark, root, "query_time_us"))


def classed_columns(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Classed events with only the given columns, which then are all that the logs' readers keep."""
    from querylens.operators import digest

    return digest.add_classes(slow_events_unified(spark, root).select("collection_id", "sql_text", *columns)).drop("sql_text")


# --------------------------------------------------------------------- changes

def plan_changes(spark: SparkSession, root: str) -> DataFrame:
    """Tables that a query class's plan reads in another way than in the server's previous plan."""
    from querylens.operators import changes

    t = _t(spark, root)
    return changes.plan_changes(t["collections"], t["plan_lines"])


def schema_changes(spark: SparkSession, root: str) -> DataFrame:
    """Columns, keys and options changed since the server's previous definition of the table."""
    from querylens.operators import changes

    t = _t(spark, root)
    return changes.schema_changes(t["collections"], t["table_definitions"])


def slow_pileups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of slow statements that ran at the same time, with their peak and the class that began them."""
    from querylens.operators import pileups

    return pileups.slow_pileups(classed_columns(spark, root, "source", "start_time", "query_time_us"))


# ------------------------------------------------------------- fleet analytics

def _review(spark: SparkSession, root: str):
    from querylens.plans.jobs import Review

    return Review(spark, root)


def slow_log_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per collection: listed log files, their size, landed lines and a missing/empty/large flag."""
    from querylens.operators import fleet

    t = _t(spark, root)
    return fleet.slow_log_inventory(t["collections"], t["log_files"], t["slow_log_lines"])


def load_counters(spark: SparkSession, root: str) -> DataFrame:
    """Status and statement counters as one long table of exact integers."""
    from querylens.operators import fleet

    t = _t(spark, root)
    return fleet.load_counters(t["status_counters"], t["statement_counters"])


def counter_validation(spark: SparkSession, root: str) -> DataFrame:
    """Counters that are not numbers, out of the 64-bit range, or given twice."""
    from querylens.operators import fleet

    t = _t(spark, root)
    return fleet.counter_validation(t["status_counters"], t["statement_counters"])


def fleet_version_census(spark: SparkSession, root: str) -> DataFrame:
    """Collections and servers per major version and flavor."""
    from querylens.operators import fleet

    t = _t(spark, root)
    return fleet.fleet_version_census(t["collections"], t["server_variables"])


def config_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per major version and setting, how many servers deviate from the modal value."""
    from querylens.operators import fleet

    t = _t(spark, root)
    return fleet.config_drift(t["collections"], t["server_variables"])


def config_changes(spark: SparkSession, root: str) -> DataFrame:
    """Settings that changed between consecutive collections of a server."""
    from querylens.operators import fleet

    t = _t(spark, root)
    return fleet.config_changes(t["collections"], t["server_variables"])


def optimizer_flag_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per optimizer flag and major version, servers with it on, off or otherwise."""
    from querylens.operators import fleet

    t = _t(spark, root)
    return fleet.optimizer_flag_drift(t["collections"], t["server_variables"])


def cost_constant_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Cost constants changed from their defaults, with the factor of change."""
    from querylens.operators import fleet

    return fleet.cost_constant_overrides(_t(spark, root)["cost_constants"])


def metric_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Health metrics far outside the usual range of the same major version."""
    from querylens.operators import fleet

    r = _review(spark, root)
    return fleet.metric_outliers(r.health_metrics, r.profile)


def setting_impact(spark: SparkSession, root: str) -> DataFrame:
    """Median health metrics of the collections holding each value of a setting."""
    from querylens.operators import fleet

    r = _review(spark, root)
    return fleet.setting_impact(r.t["server_variables"], r.health_metrics, r.profile)


def below_threshold_events(spark: SparkSession, root: str) -> DataFrame:
    """Logged statements faster than the server's long_query_time, per collection."""
    from querylens.operators import fleet

    t = _t(spark, root)
    return fleet.below_threshold_events(slow_events_unified(spark, root), t["server_variables"])


def query_time_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per collection and class, events by power-of-ten query-time bucket."""
    from querylens.operators import workload

    return workload.query_time_histogram(classed_events_of(_t(spark, root)))


def hourly_slow_load(spark: SparkSession, root: str) -> DataFrame:
    """Statements and time per collection and UTC hour of start."""
    from querylens.operators import workload

    return workload.hourly_slow_load(slow_events_unified(spark, root))


def class_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per class and UTC day: statements, total time and exact p95."""
    from querylens.operators import workload

    return workload.class_daily_trend(classed_events_of(_t(spark, root), "start_time", "query_time_us").drop("collection_id", "fingerprint"))


def new_query_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes present in a collection but not in the server's previous one."""
    from querylens.operators import workload

    t = _t(spark, root)
    return workload.new_query_classes(classed_events_of(t), t["collections"])


def regressed_query_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes whose p95 at least doubled since the server's previous collection."""
    from querylens.operators import workload

    t = _t(spark, root)
    return workload.regressed_query_classes(classed_events_of(t), t["collections"])


def wasteful_scan_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes ranked by rows examined per row sent."""
    from querylens.operators import workload

    return workload.wasteful_scan_classes(classed_events_of(_t(spark, root)))


def lock_bound_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes spending at least half their time waiting for locks."""
    from querylens.operators import workload

    return workload.lock_bound_classes(classed_events_of(_t(spark, root)))


def hot_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables ranked by the slow-query time of the statements using them."""
    from querylens.operators import workload

    return workload.hot_tables(classed_events_of(_t(spark, root), "db", "query_time_us"))


def user_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Slow statements per collection and database user."""
    from querylens.operators import workload

    return workload.user_breakdown(classed_events_of(_t(spark, root)))


def class_by_server(spark: SparkSession, root: str) -> DataFrame:
    """Per class and server: count, total and largest time, collections."""
    from querylens.operators import workload

    t = _t(spark, root)
    return workload.class_by_server(classed_events_of(t), t["collections"])


def top_query_classes(spark: SparkSession, root: str) -> DataFrame:
    """The 20 classes costing the fleet the most total query time."""
    from querylens.operators import workload

    t = _t(spark, root)
    return workload.top_query_classes(classed_events_of(t), t["collections"])


def approx_class_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, p95 and p99 query time per collection and class."""
    from querylens.operators import approx

    return approx.approx_class_percentiles(classed_events_of(_t(spark, root)))


def approx_distinct_classes(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct classes and users per server."""
    from querylens.operators import approx

    return approx.approx_distinct_classes(classed_columns(spark, root, "user_name"), _t(spark, root)["collections"])


def approx_heavy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes holding at least one percent of all logged statements."""
    from querylens.operators import approx

    return approx.approx_heavy_classes(classed_events_of(_t(spark, root)))


def server_class_history(spark: SparkSession, root: str) -> DataFrame:
    """Statements of each server per day and class, counted once where its collections overlap."""
    from querylens.operators import delivery, digest

    return delivery.server_class_history(digest.add_classes(slow_events_unified(spark, root)), _t(spark, root)["collections"])


def table_coaccess_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of tables that slow statements use together."""
    from querylens.operators import graph

    return graph.table_coaccess_components(classed_events_of(_t(spark, root), "db", "query_time_us"))


def slow_query_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Robust z-scores of each server's newest statements against its class history."""
    from querylens.operators import anomaly

    t = _t(spark, root)
    return anomaly.slow_query_anomaly_scores(classed_events_of(t), t["collections"])


def issues_report(spark: SparkSession, root: str) -> DataFrame:
    """Every error and warning found in the fleet's collections."""
    return _review(spark, root).without_statements().issues


def collection_summary(spark: SparkSession, root: str) -> DataFrame:
    """One overview row per collection."""
    return _review(spark, root).with_times_only().summary()
