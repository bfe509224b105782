"""Fleet-wide views of settings, counters, versions and slow-log inventory.

A *server* is a collection's ``server_host`` trimmed and lower-cased; a server
usually has several collections over time. "Latest collection per server" is a
``max`` over (collected_at, collection_id) per host, a combined aggregate, so a
host with very many snapshots costs nothing special.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querylens.functions.numbers import decimal_seconds_to_us
from querylens.functions.text import SUPPORTED_MAJOR_VERSIONS, clean_name, is_mariadb, major_version
from querylens.operators import servers
from querylens.operators.metrics import METRIC_REPORT_ORDER

GIB = 1073741824
UINT64_MAX = "18446744073709551615"


def host_of(c: Column) -> Column:
    return F.lower(F.trim(c))


def hosts(collections: DataFrame) -> DataFrame:
    return collections.select("collection_id", host_of(F.col("server_host")).alias("host"),
                              "collected_at", "status")


# -------------------------------------------------------------- slow-log files

def slow_log_inventory(collections: DataFrame, log_files: DataFrame, slow_log_lines: DataFrame) -> DataFrame:
    """Per collection (not failed): listed files and bytes, landed lines, and a flag."""
    live = collections.where(F.col("status") != "failed").select("collection_id")
    files = log_files.groupBy("collection_id").agg(F.count_distinct("file_path").alias("files"))
    sizes = (
        log_files.where(F.col("size_bytes").isNotNull())
        .select("collection_id", "file_path", "size_bytes").distinct()
        .groupBy("collection_id").agg(F.sum("size_bytes").cast("bigint").alias("total_bytes"))
    )
    landed = (
        slow_log_lines.select("collection_id", "file_path", "line_no").distinct()
        .groupBy("collection_id").agg(F.count(F.lit(1)).alias("landed_lines"))
    )
    inv = (
        live.join(files, "collection_id", "left").join(sizes, "collection_id", "left")
        .join(landed, "collection_id", "left")
        .select("collection_id", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"), "total_bytes",
                F.coalesce("landed_lines", F.lit(0)).cast("bigint").alias("landed_lines"))
    )
    cents = F.col("total_bytes").cast("decimal(38,0)") * 100
    truncated = ((cents - F.pmod(cents, F.lit(GIB).cast("decimal(38,0)"))) / GIB).cast("decimal(38,0)")
    flag = (
        F.when(F.col("files") == 0, F.lit("missing"))
        .when(F.col("landed_lines") == 0, F.lit("empty"))
        .when(F.col("total_bytes") > GIB, F.lit("large"))
        .otherwise(F.lit("ok"))
    )
    return inv.select(
        "collection_id", "files", "total_bytes",
        (truncated / 100).cast("decimal(20,2)").alias("size_gib"),
        "landed_lines", flag.alias("flag"))


# ------------------------------------------------------------------ counters

def load_counters(status_counters: DataFrame, statement_counters: DataFrame) -> DataFrame:
    """One long table of non-negative integer counters, exact up to 2^64 - 1."""
    from querylens.functions.numbers import whole_number

    status = status_counters.distinct().select(
        "collection_id", F.lit("status").alias("source"),
        F.lower(F.regexp_replace("variable_name", "^[ \t]+|[ \t]+$", "")).alias("name"),
        whole_number(F.col("variable_value")).alias("value"))
    stmt = statement_counters.distinct().select(
        "collection_id", F.lit("statement").alias("source"), F.lower("event_name").alias("name"),
        F.col("count_star").cast("decimal(20,0)").alias("value"))
    return status.unionByName(stmt).groupBy("collection_id", "source", "name").agg(
        F.sum("value").try_cast("decimal(20,0)").alias("value"))


def _beyond_uint64(digits: Column) -> Column:
    d = F.regexp_replace(digits, "^0+(?=.)", "")
    return (F.length(d) > 20) | ((F.length(d) == 20) & (d > F.lit(UINT64_MAX)))


def counter_validation(status_counters: DataFrame, statement_counters: DataFrame) -> DataFrame:
    """Counters that are not numbers, exceed the unsigned 64-bit range, or conflict."""
    status = status_counters.distinct().select(
        "collection_id", F.lit("status").alias("source"),
        F.lower(F.regexp_replace("variable_name", "^[ \t]+|[ \t]+$", "")).alias("name"),
        F.col("variable_value").alias("raw"))
    stmt = statement_counters.distinct().select(
        "collection_id", F.lit("statement").alias("source"), F.lower("event_name").alias("name"),
        F.col("count_star").cast("string").alias("raw"))
    both = status.unionByName(stmt)
    t = F.regexp_replace("raw", "^[ \t]+|[ \t]+$", "")
    numeric = t.rlike(r"^[0-9]+\z")
    per_name = both.groupBy("collection_id", "source", "name").agg(
        F.count_distinct("raw").alias("value_count"),
        F.max((F.col("source") == "status") & ~numeric).alias("nan"),
        F.max(numeric & _beyond_uint64(t)).alias("oor"),
    )
    problems = F.filter(F.array(
        F.when(F.col("nan"), F.lit("not_a_number")),
        F.when(F.col("oor"), F.lit("out_of_range")),
        F.when(F.col("value_count") >= 2, F.lit("conflict")),
    ), lambda p: p.isNotNull())
    return per_name.select("collection_id", "source", "name", F.explode(problems).alias("problem"),
                           F.col("value_count").cast("bigint"))


# ----------------------------------------------------------- versions, flavors

def flavor(version: Column) -> Column:
    return (
        F.when(is_mariadb(version), F.lit("mariadb"))
        .when(F.coalesce(version.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+-[0-9]+\z"), F.lit(False)), F.lit("percona"))
        .otherwise(F.lit("mysql"))
    )


def fleet_version_census(collections: DataFrame, server_variables: DataFrame) -> DataFrame:
    prof = servers.settings_wide(server_variables, ("version", "innodb_version"))
    joined = prof.join(hosts(collections), "collection_id")
    return (
        joined.select("collection_id", "host", major_version(F.col("innodb_version")).alias("major_version"),
                      flavor(F.col("version")).alias("flavor"))
        .groupBy("major_version", "flavor")
        .agg(F.count(F.lit(1)).alias("collections"), F.count_distinct("host").alias("servers"))
        .withColumn("supported", F.coalesce(F.col("major_version").isin(*SUPPORTED_MAJOR_VERSIONS), F.lit(False)))
    )


# --------------------------------------------------------------- config views

# Settings that identify a server rather than configure it.
IDENTITY_SETTINGS = ("version", "innodb_version", "hostname", "server_id", "slow_query_log_file", "datadir")


def _compare_value(c: Column) -> Column:
    u = F.upper(c)
    return F.when(u == "ON", F.lit("1")).when(u == "OFF", F.lit("0")).otherwise(c)


def latest_per_server(collections: DataFrame, eligible: DataFrame | None = None) -> DataFrame:
    """(host, collection_id) of each server's latest collection among ``eligible`` ids."""
    h = hosts(collections)
    if eligible is not None:
        h = h.join(eligible.select("collection_id").distinct(), "collection_id", "left_semi")
    best = h.groupBy("host").agg(F.max(F.struct("collected_at", "collection_id")).alias("_b"))
    return best.select("host", F.col("_b.collection_id").alias("collection_id"))


def config_drift(collections: DataFrame, server_variables: DataFrame) -> DataFrame:
    """Per major version and setting: servers, the modal value and how many deviate."""
    vars_ = servers.load_server_variables(server_variables)
    latest = latest_per_server(collections, vars_)
    major = servers.settings_wide(server_variables, ("innodb_version",)).select(
        "collection_id", major_version(F.col("innodb_version")).alias("major_version"))
    rows = (
        vars_.where(~F.col("name").isin(*IDENTITY_SETTINGS))
        .join(latest.select("collection_id"), "collection_id", "left_semi")
        .join(major, "collection_id")
        .select("major_version", "name", _compare_value(F.col("value")).alias("value"))
    )
    counts = rows.groupBy("major_version", "name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("major_version", "name").agg(
        F.sum("n").alias("servers"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").isNull().alias("is_null"),
                       F.col("value").alias("v"), F.col("n").alias("n"))).alias("_m"),
    ).select("major_version", "name", F.col("servers").cast("bigint"),
             F.col("_m.v").alias("modal_value"), (F.col("servers") - F.col("_m.n")).cast("bigint").alias("deviating"))


def consecutive_collections(collections: DataFrame, eligible: DataFrame) -> DataFrame:
    """(host, collection_id, previous_collection_id) over a server's eligible collections.

    Ordered by collected_at then collection_id. The window runs over collection
    rows (one per snapshot), never over log or event rows.
    """
    h = hosts(collections).join(eligible.select("collection_id").distinct(), "collection_id", "left_semi")
    w = Window.partitionBy("host").orderBy("collected_at", "collection_id")
    return h.select("host", "collection_id", F.lag("collection_id").over(w).alias("previous_collection_id"))


def config_changes(collections: DataFrame, server_variables: DataFrame) -> DataFrame:
    vars_ = servers.load_server_variables(server_variables)
    live = collections.where(F.col("status") != "failed")
    pairs = consecutive_collections(live, vars_).where(F.col("previous_collection_id").isNotNull())
    # Merged, never broadcast: settings compress so well that their files look far smaller than their rows.
    v = vars_.select("collection_id", "name", _compare_value(F.col("value")).alias("value")).hint("merge")
    new = pairs.join(v, "collection_id").select(
        "host", "collection_id", "previous_collection_id", "name",
        F.lit(None).cast("string").alias("old"), F.col("value").alias("new"), F.lit(True).alias("in_new"))
    old = pairs.join(v.withColumnRenamed("collection_id", "previous_collection_id"), "previous_collection_id").select(
        "host", "collection_id", "previous_collection_id", "name",
        F.col("value").alias("old"), F.lit(None).cast("string").alias("new"), F.lit(False).alias("in_new"))
    both = new.unionByName(old).groupBy("host", "collection_id", "previous_collection_id", "name").agg(
        F.max("old").alias("old_value"), F.max("new").alias("new_value"))
    return both.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def optimizer_flag_drift(collections: DataFrame, server_variables: DataFrame) -> DataFrame:
    wide = servers.settings_wide(server_variables, ("optimizer_switch", "innodb_version"))
    has_switch = wide.where(F.col("optimizer_switch").isNotNull())
    latest = latest_per_server(collections, has_switch)
    chosen = has_switch.join(latest.select("collection_id"), "collection_id", "left_semi")
    pieces = F.filter(F.split(F.col("optimizer_switch"), ","), lambda p: F.instr(p, "=") > 0)
    flags = (
        chosen.select("collection_id", major_version(F.col("innodb_version")).alias("major_version"),
                      F.posexplode(pieces).alias("pos", "piece"))
        .select("collection_id", "major_version", "pos",
                F.lower(F.trim(F.substring_index("piece", "=", 1))).alias("flag"),
                F.lower(F.trim(F.expr("substr(piece, instr(piece, '=') + 1)"))).alias("state"))
        .groupBy("collection_id", "major_version", "flag")
        .agg(F.max(F.struct("pos", "state"))["state"].alias("state"))
    )
    return flags.groupBy("major_version", "flag").agg(
        F.count(F.when(F.col("state") == "on", 1)).alias("servers_on"),
        F.count(F.when(F.col("state") == "off", 1)).alias("servers_off"),
        F.count(F.when(~F.col("state").isin("on", "off"), 1)).alias("servers_other"),
    )


def cost_constant_overrides(cost_constants: DataFrame) -> DataFrame:
    rows = cost_constants.distinct().where(
        F.col("cost_value").isNotNull()
        & (F.col("default_value").isNull() | (F.col("cost_value") != F.col("default_value"))))
    factor = F.when(F.col("default_value").isNull() | (F.col("default_value") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("cost_value") / F.col("default_value"))
    return rows.select("collection_id", "cost_table", "engine_name", "device_type", "cost_name",
                       "cost_value", "default_value", factor.alias("factor"))


def metric_outliers(metrics: DataFrame, profile: DataFrame, fence: float = 3.0, min_group: int = 5) -> DataFrame:
    """Collections whose metric lies beyond q3 + 3 IQR or below q1 - 3 IQR for their major version.

    ``metrics`` has one row per collection (see
    :func:`querylens.operators.metrics.as_doubles`); quartiles interpolate
    linearly. A group holds one value per collection of a major version.
    """
    long = metrics.join(profile.select("collection_id", "major_version"), "collection_id").select(
        "collection_id", "major_version",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                            for m in METRIC_REPORT_ORDER])).alias("_m")).select(
        "collection_id", "major_version", "_m.metric", "_m.value")
    quart = long.where(F.col("value").isNotNull()).groupBy("major_version", "metric").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile("value", 0.25).alias("q1"), F.percentile("value", 0.75).alias("q3"),
    ).where(F.col("_n") >= min_group)
    j = long.join(quart, ["major_version", "metric"])
    iqr = F.col("q3") - F.col("q1")
    direction = (F.when(F.col("value") < F.col("q1") - fence * iqr, F.lit("low"))
                 .when(F.col("value") > F.col("q3") + fence * iqr, F.lit("high")))
    return j.withColumn("direction", direction).where(F.col("direction").isNotNull()).select(
        "collection_id", "metric", "major_version", "value", "q1", "q3", "direction")


def below_threshold_events(events: DataFrame, server_variables: DataFrame) -> DataFrame:
    lqt = (
        server_variables.where(clean_name(F.col("variable_name")) == "long_query_time")
        .groupBy("collection_id").agg(F.max("variable_value").alias("_v"))
        .select("collection_id", decimal_seconds_to_us(F.col("_v")).alias("threshold_us"))
        .where(F.col("threshold_us").isNotNull())
    )
    per = events.join(lqt, "collection_id").groupBy("collection_id", "threshold_us").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("query_time_us") < F.col("threshold_us"), 1)).alias("below"),
    )
    return per.select("collection_id", "threshold_us", "events", "below",
                      (F.col("below") / F.col("events")).alias("below_share"))


def setting_impact(server_variables: DataFrame, metrics: DataFrame, profile: DataFrame, least_collections: int = 5) -> DataFrame:
    """Median health metrics of the collections that hold each value of a setting.

    Compares within one major version, and only settings that have several values
    there. Each optimizer switch flag is a setting of its own. ``spread`` is how far
    the medians lie apart among values that at least ``least_collections``
    collections hold. A group holds one number per collection.
    """
    known = servers.load_server_variables(server_variables).where(F.col("value").isNotNull() & ~F.col("name").isin(*IDENTITY_SETTINGS))
    pieces = F.filter(F.split("value", ","), lambda p: F.instr(p, "=") > 0)
    flags = known.where("name = 'optimizer_switch'").select("collection_id", F.posexplode(pieces).alias("pos", "piece")).groupBy(
        "collection_id", F.concat(F.lit("optimizer_switch."), F.lower(F.trim(F.substring_index("piece", "=", 1)))).alias("name")).agg(
        F.max(F.struct("pos", F.lower(F.trim(F.expr("substr(piece, instr(piece, '=') + 1)"))).alias("state")))["state"].alias("value"))
    settings = known.where("name <> 'optimizer_switch'").select("collection_id", "name", _compare_value(F.col("value")).alias("value")).unionByName(flags)
    measured = profile.where("major_version is not null").select("collection_id", "major_version").join(metrics, "collection_id", "left")
    held = settings.join(measured, "collection_id").groupBy("major_version", "name", "value").agg(
        F.count(F.lit(1)).alias("collections"),
        *[F.expr(f"percentile_disc(0.5) within group (order by `{m}`)").alias(m) for m in METRIC_REPORT_ORDER])
    setting = ["major_version", "name"]
    several = held.groupBy(*setting).agg(
        F.count(F.lit(1)).alias("_values"), F.count_if(F.col("collections") >= least_collections).alias("_common"),
        *[(F.max(common) - F.min(common)).alias(f"_{m}") for m in METRIC_REPORT_ORDER
          for common in [F.when(F.col("collections") >= least_collections, F.col(m))]]).where("_values > 1")
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("median_value"), F.col(f"_{m}").alias("spread"))
                               for m in METRIC_REPORT_ORDER])).alias("m")
    return held.join(several, setting).select(*setting, "value", "collections", "_common", each).select(
        *setting, "value", "m.metric", "collections", "m.median_value", F.when(F.col("_common") > 1, F.col("m.spread")).alias("spread"))
