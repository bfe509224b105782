"""Server identity and configuration reports.

All reports start from :func:`settings_wide`: one conditional aggregation per
collection that turns the long ``server_variables`` table into one row with a
column per setting (one shuffle, combined map-side). Report rows are then
produced by exploding a fixed array of structs per collection, a narrow
operation with no join against a spec table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querylens.functions.text import (
    SUPPORTED_MAJOR_VERSIONS,
    clean_name,
    flag,
    is_mariadb,
    is_on,
    major_version,
    norm_on_off,
    strip_blanks,
)

# Settings written to the general report, in report order (after the two
# versions and the ten health metrics).
GENERAL_SETTINGS = (
    "transaction_isolation", "innodb_stats_on_metadata", "query_cache_type",
    "query_cache_size", "query_cache_limit", "tmp_table_size", "max_heap_table_size",
    "sort_buffer_size", "join_buffer_size", "max_sort_length",
)
# InnoDB statistics settings, in report order; the last two are reported only on
# MariaDB servers without persistent statistics.
STATS_SETTINGS = (
    "innodb_stats_persistent", "innodb_stats_auto_recalc", "innodb_stats_include_delete_marked",
    "innodb_stats_method", "innodb_stats_on_metadata", "innodb_stats_persistent_sample_pages",
    "innodb_stats_sample_pages", "innodb_stats_transient_sample_pages",
)
MARIADB_STATS_SETTINGS = ("innodb_stats_traditional", "use_stat_tables")
STATS_BOOLEAN_SETTINGS = (
    "innodb_stats_persistent", "innodb_stats_auto_recalc", "innodb_stats_include_delete_marked",
    "innodb_stats_on_metadata", "innodb_stats_traditional",
)
SLOW_LOG_SETTINGS = (
    "slow_query_log", "long_query_time", "log_slow_admin_statements",
    "log_slow_slave_statements", "min_examined_row_limit", "log_output", "slow_query_log_file",
)
# Settings a collection must have (a missing one is an error) and may have
# (a missing one is a warning). Isolation and the MariaDB statistics settings
# depend on the server and are added in missing_variables.
REQUIRED_SETTINGS = (
    "version", "innodb_version", "innodb_stats_on_metadata", "tmp_table_size",
    "max_heap_table_size", "sort_buffer_size", "join_buffer_size", "max_sort_length",
    "innodb_stats_persistent", "innodb_stats_auto_recalc", "innodb_stats_include_delete_marked",
    "innodb_stats_method", "innodb_stats_persistent_sample_pages",
    "innodb_stats_transient_sample_pages", "optimizer_switch", "long_query_time",
    "min_examined_row_limit", "log_output", "slow_query_log_file",
)
OPTIONAL_SETTINGS = (
    "query_cache_type", "query_cache_size", "query_cache_limit", "innodb_stats_sample_pages",
    "slow_query_log", "log_slow_admin_statements", "log_slow_slave_statements",
)

ALL_SETTINGS = tuple(dict.fromkeys(
    ("version", "innodb_version", "show_compatibility_56", "tx_isolation", "optimizer_switch")
    + GENERAL_SETTINGS + STATS_SETTINGS + MARIADB_STATS_SETTINGS + SLOW_LOG_SETTINGS
    + REQUIRED_SETTINGS + OPTIONAL_SETTINGS
))


def load_server_variables(server_variables: DataFrame) -> DataFrame:
    """One value per (collection_id, clean name): the largest non-NULL text."""
    return (
        server_variables
        .select("collection_id", clean_name(F.col("variable_name")).alias("name"),
                F.col("variable_value").alias("value"))
        .groupBy("collection_id", "name")
        .agg(F.max("value").alias("value"))
    )


def settings_wide(server_variables: DataFrame, names=ALL_SETTINGS) -> DataFrame:
    """One row per collection with a column per setting (NULL when absent).

    Rows of one clean name resolve to their largest non-NULL value, the same
    rule as :func:`load_server_variables`.
    """
    name = clean_name(F.col("variable_name"))
    return (
        server_variables
        .select("collection_id", name.alias("_name"), F.col("variable_value").alias("_value"))
        .groupBy("collection_id")
        .agg(*[F.max(F.when(F.col("_name") == n, F.col("_value"))).alias(n) for n in names])
    )


def with_profile(wide: DataFrame) -> DataFrame:
    """Add major_version, is_mariadb and counter_source to a wide settings row."""
    major = major_version(F.col("innodb_version"))
    ps = (major == "8.0") | ((major == "5.7") & (F.col("show_compatibility_56") == "0"))
    return (
        wide.withColumn("major_version", major)
        .withColumn("is_mariadb", is_mariadb(F.col("version")))
        .withColumn("counter_source",
                    F.when(F.coalesce(ps, F.lit(False)), F.lit("performance_schema"))
                    .otherwise(F.lit("information_schema")))
    )


def server_profile(server_variables: DataFrame) -> DataFrame:
    p = with_profile(settings_wide(server_variables, ("version", "innodb_version", "show_compatibility_56")))
    return p.select("collection_id", "version", "innodb_version", "major_version", "is_mariadb",
                    F.col("show_compatibility_56").alias("compat56"))


def supported_flag(major: Column) -> Column:
    return F.coalesce(major.isin(*SUPPORTED_MAJOR_VERSIONS), F.lit(False))


def supported_servers(server_variables: DataFrame) -> DataFrame:
    p = with_profile(settings_wide(server_variables, ("version", "innodb_version", "show_compatibility_56")))
    supported = supported_flag(F.col("major_version"))
    reason = (F.when(supported, F.lit(None).cast("string"))
              .when(F.col("major_version").isNull(), F.lit("no_version"))
              .otherwise(F.lit("unsupported_version")))
    return p.select("collection_id", "major_version", supported.alias("supported"), reason.alias("reason"))


def counter_source(server_variables: DataFrame) -> DataFrame:
    p = with_profile(settings_wide(server_variables, ("version", "innodb_version", "show_compatibility_56")))
    return p.select("collection_id", "major_version", "counter_source")


def _entry(*fields: tuple[str, Column]) -> Column:
    return F.struct(*[c.alias(n) for n, c in fields])


def _explode_entries(df: DataFrame, entries: list[Column], keep=lambda e: F.lit(True)) -> DataFrame:
    arr = F.filter(F.array(*entries), keep)
    return df.select("collection_id", F.explode(arr).alias("_e")).select("collection_id", "_e.*")


def missing_variables(server_variables: DataFrame) -> DataFrame:
    """Required settings a collection lacks (error) and optional ones (warning)."""
    p = with_profile(settings_wide(server_variables))
    major, mariadb = F.col("major_version"), F.col("is_mariadb")
    isolation_8 = F.coalesce(major == "8.0", F.lit(False))
    needs_mariadb_stats = mariadb & ~is_on(F.col("innodb_stats_persistent"))
    specs: list[tuple[str, str, Column]] = (
        [(n, "error", F.lit(True)) for n in REQUIRED_SETTINGS]
        + [("transaction_isolation", "error", isolation_8), ("tx_isolation", "error", ~isolation_8)]
        + [(n, "error", needs_mariadb_stats) for n in MARIADB_STATS_SETTINGS]
        + [(n, "warning", F.lit(True)) for n in OPTIONAL_SETTINGS]
        + [("show_compatibility_56", "warning", F.coalesce(major == "5.7", F.lit(False)))]
    )
    entries = [
        _entry(("variable_name", F.lit(n)), ("severity", F.lit(sev)),
               ("_missing", applies & F.col(n).isNull()))
        for n, sev, applies in specs
    ]
    return _explode_entries(p, entries, lambda e: e["_missing"]).drop("_missing")


def _report_rows(p: DataFrame, items: list[tuple[int, str, Column, Column]]) -> DataFrame:
    entries = [
        _entry(("position", F.lit(pos).cast("int")), ("name", F.lit(name)),
               ("value", value.cast("string")), ("_keep", keep))
        for pos, name, value, keep in items
    ]
    return _explode_entries(p, entries, lambda e: e["_keep"]).drop("_keep")


def isolation_value() -> Column:
    return F.when(F.coalesce(F.col("major_version") == "8.0", F.lit(False)),
                  F.col("transaction_isolation")).otherwise(F.col("tx_isolation"))


def general_info_rows(p: DataFrame) -> DataFrame:
    """22 rows per collection from a profile row joined with metric texts.

    ``p`` holds the wide settings, the profile columns and one ``<metric>_text``
    column per health metric.
    """
    from querylens.operators.metrics import METRIC_REPORT_ORDER

    values: list[tuple[str, Column]] = [("version", F.col("version")),
                                        ("innodb_version", F.col("innodb_version"))]
    values += [(m, F.col(f"{m}_text")) for m in METRIC_REPORT_ORDER]
    values += [("transaction_isolation", isolation_value()),
               ("innodb_stats_on_metadata", norm_on_off(F.col("innodb_stats_on_metadata")))]
    values += [(n, F.col(n)) for n in GENERAL_SETTINGS[2:]]
    items = [(i + 1, n, v, F.lit(True)) for i, (n, v) in enumerate(values)]
    return _report_rows(p, items)


def stats_conf_rows(p: DataFrame) -> DataFrame:
    def shown(n: str) -> Column:
        return norm_on_off(F.col(n)) if n in STATS_BOOLEAN_SETTINGS else F.col(n)

    extra = F.col("is_mariadb") & ~is_on(F.col("innodb_stats_persistent"))
    items = [(i + 1, n, shown(n), F.lit(True)) for i, n in enumerate(STATS_SETTINGS)]
    items += [(9 + i, n, shown(n), extra) for i, n in enumerate(MARIADB_STATS_SETTINGS)]
    return _report_rows(p, items)


def stats_conf_report(server_variables: DataFrame) -> DataFrame:
    return stats_conf_rows(with_profile(settings_wide(server_variables)))


def optimizer_switch_rows(wide: DataFrame) -> DataFrame:
    """Raw optimizer_switch at position 0, then one row per name=value flag."""
    raw = F.col("optimizer_switch")
    pieces = F.filter(
        F.split(raw, ","),
        lambda piece: (F.instr(piece, "=") > 0) & (strip_blanks(F.substring_index(piece, "=", 1)) != ""),
    )
    base = wide.where(raw.isNotNull()).select("collection_id", raw.alias("_raw"), pieces.alias("_pieces"))
    head = base.select("collection_id", F.lit(0).alias("position"),
                       F.lit("optimizer_switch").alias("name"), F.col("_raw").alias("value"))
    flags = (
        base.select("collection_id", F.posexplode("_pieces").alias("_pos", "_piece"))
        .select(
            "collection_id",
            (F.col("_pos") + 1).cast("int").alias("position"),
            strip_blanks(F.substring_index("_piece", "=", 1)).alias("name"),
            strip_blanks(F.expr("substr(_piece, instr(_piece, '=') + 1)")).alias("value"),
        )
    )
    return head.unionByName(flags)


def optimizer_switch_report(server_variables: DataFrame) -> DataFrame:
    return optimizer_switch_rows(settings_wide(server_variables, ("optimizer_switch",)))


def slow_log_settings_rows(p: DataFrame) -> DataFrame:
    raw = F.col("slow_query_log")
    min_rows = strip_blanks(F.col("min_examined_row_limit"))
    from querylens.functions.numbers import decimal_seconds_to_us

    return p.select(
        "collection_id",
        flag(raw).alias("slow_query_log"),
        (~F.coalesce(raw.isin("1", "ON"), F.lit(False))).alias("log_off_warning"),
        decimal_seconds_to_us(F.col("long_query_time")).alias("long_query_time_us"),
        flag(F.col("log_slow_admin_statements")).alias("log_slow_admin_statements"),
        flag(F.col("log_slow_slave_statements")).alias("log_slow_slave_statements"),
        F.when(min_rows.rlike(r"^[+-]?[0-9]+\z"), min_rows.try_cast("bigint")).alias("min_examined_row_limit"),
        F.col("log_output"),
        F.col("slow_query_log_file"),
    )


def slow_log_settings(server_variables: DataFrame) -> DataFrame:
    return slow_log_settings_rows(settings_wide(server_variables, SLOW_LOG_SETTINGS))


def _as_integer(c: Column) -> Column:
    t = strip_blanks(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint"))


def stats_sampling_rows(p: DataFrame) -> DataFrame:
    persistent = is_on(F.col("innodb_stats_persistent"))
    traditional = is_on(F.col("innodb_stats_traditional"))
    method = (F.when(persistent, F.lit("persistent"))
              .when(F.col("is_mariadb"), F.when(traditional, F.lit("dynamic")))
              .otherwise(F.lit("transient")))
    pages = (F.when(persistent, _as_integer(F.col("innodb_stats_persistent_sample_pages")))
             .when(F.col("is_mariadb"), F.lit(None).cast("bigint"))
             .otherwise(_as_integer(F.col("innodb_stats_transient_sample_pages"))))
    return p.select("collection_id", method.alias("method"), pages.alias("pages"))


def stats_sampling(server_variables: DataFrame) -> DataFrame:
    return stats_sampling_rows(with_profile(settings_wide(server_variables)))


COST_COLUMNS = ("cost_table", "engine_name", "device_type", "cost_name", "cost_value", "default_value")


def cost_model_rows(profile: DataFrame, cost_constants: DataFrame) -> DataFrame:
    """Cost constants picked by server flavor; one note row for MySQL 5.6."""
    prof = profile.select("collection_id", "is_mariadb", "major_version")
    is56 = F.coalesce(F.col("major_version") == "5.6", F.lit(False))
    costs = cost_constants.distinct()
    route = (
        (F.col("is_mariadb") & (F.col("cost_table") == "optimizer_costs"))
        | (~F.col("is_mariadb") & ~is56 & F.col("cost_table").isin("server_cost", "engine_cost"))
    )
    picked = (
        prof.join(costs, "collection_id").where(route)
        .select("collection_id", *COST_COLUMNS,
                F.coalesce("cost_value", "default_value").alias("effective_value"),
                F.lit(None).cast("string").alias("note"))
    )
    note = prof.where(~F.col("is_mariadb") & is56).select(
        "collection_id",
        *[F.lit(None).cast(t).alias(c) for c, t in zip(
            COST_COLUMNS, ("string", "string", "int", "string", "double", "double"))],
        F.lit(None).cast("double").alias("effective_value"),
        F.lit("MySQL 5.6 does not support cost tables").alias("note"),
    )
    return picked.unionByName(note)


def cost_model_report(server_variables: DataFrame, cost_constants: DataFrame) -> DataFrame:
    profile = with_profile(settings_wide(server_variables, ("version", "innodb_version", "show_compatibility_56")))
    return cost_model_rows(profile, cost_constants)
