"""Query classes and the slow-query digest.

Events (see :func:`querylens.sources.slow_log.slow_events`) get a literal-free
fingerprint and a class id; the digest then aggregates per class with counts,
time range, sums, averages and exact percentiles of time and rows. Aggregation
is combined map-side, percentiles come from counted values in
:mod:`querylens.operators.quantiles`, and ranks within a collection use a
window over class rows (one row per class, never per event).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querylens.functions.fingerprint import class_id, fingerprint
from querylens.functions.text import clean_name, is_on
from querylens.operators.quantiles import grouped_percentiles
from querylens.operators.ranking import global_row_number

MEASURES = ("query_time_us", "lock_time_us", "rows_sent", "rows_examined")
PERCENTILES = {"median": 0.5, "p95": 0.95}


def add_classes(events: DataFrame) -> DataFrame:
    fp = fingerprint(F.col("sql_text"))
    return events.withColumn("fingerprint", fp).withColumn("class_id", class_id(F.col("fingerprint")))


def fingerprint_rows(events: DataFrame) -> DataFrame:
    return add_classes(events).select(
        "collection_id", "source", "file_path", "line_no", "start_time", "sql_text", "fingerprint", "class_id")


def class_percentiles(events: DataFrame, keys: list[str], measures=MEASURES,
                      probs=PERCENTILES) -> DataFrame:
    """Exact percentiles of several measures per group."""
    return grouped_percentiles(events, keys, list(measures), dict(probs))


def class_stats(events: DataFrame, keys: list[str], extra: list[Column] | None = None) -> DataFrame:
    aggs = [
        F.min("fingerprint").alias("fingerprint"),
        F.count(F.lit(1)).alias("query_count"),
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"),
    ]
    for m in MEASURES:
        aggs += [F.sum(m).cast("bigint").alias(f"{m}_sum"), F.min(m).alias(f"{m}_min"),
                 F.max(m).alias(f"{m}_max"), F.avg(m).alias(f"{m}_avg")]
    stats = events.groupBy(*keys).agg(*aggs, *(extra or []))
    pct = class_percentiles(events, keys)
    return stats.join(pct, keys, "left")


def _digest_columns(prefix: list[str]) -> list[str]:
    cols = [*prefix, "class_id", "fingerprint", "query_count", "first_seen", "last_seen"]
    for m in MEASURES:
        cols += [f"{m}_sum", f"{m}_min", f"{m}_max", f"{m}_avg", f"{m}_median", f"{m}_p95"]
    return cols


def query_digest(classed: DataFrame) -> DataFrame:
    """One row per (collection_id, class_id); share and rank within the collection."""
    keys = ["collection_id", "class_id"]
    d = class_stats(classed, keys, [F.array_sort(F.collect_set("db")).alias("db_list")])
    coll = Window.partitionBy("collection_id")
    order = Window.partitionBy("collection_id").orderBy(F.desc("query_time_us_sum"), "class_id")
    return d.select(
        *_digest_columns(["collection_id"]),
        F.try_divide(F.col("query_time_us_sum").cast("double"),
                     F.sum("query_time_us_sum").over(coll).cast("double")).alias("time_share"),
        F.row_number().over(order).cast("int").alias("rank"),
        "db_list",
    )


def fleet_query_digest(classed: DataFrame) -> DataFrame:
    """One row per class over all collections; share and rank over the fleet."""
    d = class_stats(classed, ["class_id"], [F.count_distinct("collection_id").alias("collections")])
    total = d.select(F.sum("query_time_us_sum").cast("double")).scalar()
    d = d.withColumn("time_share", F.try_divide(F.col("query_time_us_sum").cast("double"), total))
    ranked = global_row_number(d, [F.desc("query_time_us_sum"), F.asc("class_id")])
    return ranked.select("collections", *_digest_columns([]), "time_share", "rank")


def empty_digests(collections: DataFrame, events: DataFrame) -> DataFrame:
    """Collections (not failed) whose logs gave no statement at all."""
    live = collections.where(F.col("status") != "failed").select("collection_id")
    has = events.select("collection_id").distinct()
    return live.join(has, "collection_id", "left_anti").select(
        "collection_id", F.lit("empty_digest").alias("code"), F.lit("error").alias("severity"))


def explain_worklist(classed: DataFrame) -> DataFrame:
    """The slowest statement per (collection, class), raw literals included. Keep private.

    Order: largest query time (NULL lowest), earliest start (NULL last), then
    smallest text, source, file and line. One ``min`` over an ordering struct,
    so the choice is a single map-side combined aggregate.
    """
    qt = F.col("query_time_us")
    order = F.struct(
        qt.isNull().alias("qt_null"),
        (-qt).alias("neg_qt"),
        F.col("start_time").isNull().alias("start_null"),
        F.col("start_time").alias("start"),
        F.col("sql_text").alias("text"),
        F.col("source"), F.col("file_path"), F.col("line_no"),
        F.col("db"), qt.alias("query_time_us"),
    )
    pick = classed.groupBy("collection_id", "class_id").agg(F.min(order).alias("_w"))
    return pick.select("collection_id", "class_id", F.col("_w.text").alias("sql_text"), "_w.db",
                       "_w.query_time_us")


# --------------------------------------------------------------- tables in use

_NAME = r"(?:`[^`]*`|[a-z0-9_$]+)"
_QUAL = rf"{_NAME}(?:\.{_NAME})?"
_KEYWORDS = (
    "where", "join", "inner", "left", "right", "cross", "straight_join", "natural", "on", "using",
    "group", "order", "limit", "having", "union", "for", "lock", "window", "set", "values", "select",
    "partition", "use", "force", "ignore", "into", "as", "full", "outer", "returning", "from",
)
_ALIAS = rf"(?:\s+(?:as\s+)?(?!(?:{'|'.join(_KEYWORDS)})(?![a-z0-9_$])){_NAME})?"
_ITEM = rf"{_QUAL}{_ALIAS}"
_AFTER_KEYWORD = rf"(?<![a-z0-9_$])(?:from|join|into)\s+({_QUAL})"
_LEADING_UPDATE = rf"^update\s+({_QUAL})"
_FROM_LIST = rf"(?<![a-z0-9_$])from\s+({_ITEM}(?:\s*,\s*{_ITEM})+)"


def referenced_names(fp: Column) -> Column:
    """Distinct identifiers (backticks kept) referenced as tables in a fingerprint."""
    singles = F.regexp_extract_all(fp, F.lit(_AFTER_KEYWORD), 1)
    update = F.regexp_extract_all(fp, F.lit(_LEADING_UPDATE), 1)
    lists = F.regexp_extract_all(fp, F.lit(_FROM_LIST), 1)
    items = F.flatten(F.transform(lists, lambda s: F.split(s, r"\s*,\s*")))
    listed = F.transform(items, lambda it: F.regexp_extract(it, rf"^({_QUAL})", 1))
    return F.array_distinct(F.filter(F.concat(singles, update, listed), lambda x: x != ""))


def split_names(names: Column) -> tuple[Column, Column]:
    """Qualified names as '`db`.`t`' and bare table names, backticks removed."""
    # A dot inside backticks belongs to the name.
    pieces = lambda n: F.regexp_extract_all(n, F.lit(r"(`[^`]*`|[^`.]+)"), 1)
    parts = F.transform(names, lambda n: F.transform(pieces(n), lambda x: F.replace(x, F.lit("`"), F.lit(""))))
    qualified = F.transform(
        F.filter(parts, lambda p: F.size(p) == 2),
        lambda p: F.concat(F.lit("`"), p[0], F.lit("`.`"), p[1], F.lit("`")))
    bare = F.transform(F.filter(parts, lambda p: F.size(p) == 1), lambda p: p[0])
    return qualified, bare


def class_tables(classed: DataFrame) -> DataFrame:
    """(class_id, qualified, bare) from each distinct fingerprint."""
    fps = classed.select("class_id", "fingerprint").distinct()
    names = referenced_names(F.col("fingerprint"))
    q, b = split_names(names)
    return fps.select("class_id", q.alias("qualified"), b.alias("bare"))


def _qualify(bare: Column, db: Column) -> Column:
    return F.transform(bare, lambda t: F.concat(F.lit("`"), db, F.lit("`.`"), t, F.lit("`")))


def class_references(classed: DataFrame) -> DataFrame:
    """(collection_id, class_id, table_name): the tables behind each class of a collection."""
    groups = classed.select("collection_id", "class_id", "db").distinct()
    return _with_tables(groups, classed).select("collection_id", "class_id", F.explode("tables").alias("table_name")).distinct()


def table_references(classed: DataFrame) -> DataFrame:
    """Distinct tables per collection behind its slow statements, with their schema command."""
    out = class_references(classed).select("collection_id", "table_name").distinct()
    return out.withColumn("command", F.concat(F.lit("SHOW CREATE TABLE "), F.col("table_name"), F.lit("\\G")))


def event_tables(classed: DataFrame) -> DataFrame:
    """Per (collection, class, db) group of events: its distinct tables, count and time."""
    groups = classed.groupBy("collection_id", "class_id", "db").agg(
        F.count(F.lit(1)).alias("queries"), F.sum("query_time_us").cast("bigint").alias("time_us"))
    return _with_tables(groups, classed)


def _with_tables(groups: DataFrame, classed: DataFrame) -> DataFrame:
    """Add the distinct ``tables`` of each (class, db)."""
    own = F.when(F.col("db").isNotNull(), _qualify(F.col("bare"), F.col("db"))).otherwise(F.array())
    return groups.join(class_tables(classed), "class_id").select(
        *[groups[c] for c in groups.columns], F.array_distinct(F.concat(F.col("qualified"), own)).alias("tables"))


def schema_info(refs: DataFrame, table_definitions: DataFrame, server_variables: DataFrame) -> DataFrame:
    defs = table_definitions.groupBy("collection_id", "table_name").agg(
        F.min(F.col("ddl").cast("binary")).cast("string").alias("ddl"))
    meta = (
        server_variables.where(clean_name(F.col("variable_name")) == "innodb_stats_on_metadata")
        .groupBy("collection_id").agg(F.max("variable_value").alias("_m"))
    )
    return (
        refs.select("collection_id", "table_name")
        .join(defs, ["collection_id", "table_name"], "left")
        .join(meta, "collection_id", "left")
        .select("collection_id", "table_name", "ddl", is_on(F.col("_m")).alias("defer_advised"))
    )


def missing_table_definitions(refs: DataFrame, table_definitions: DataFrame) -> DataFrame:
    used = refs.select("collection_id", "table_name").distinct()
    defined = table_definitions.select("collection_id", "table_name").distinct()
    with_defs = defined.select("collection_id").distinct()
    no_def = used.join(with_defs, "collection_id", "left_semi").join(
        defined, ["collection_id", "table_name"], "left_anti").withColumn("kind", F.lit("no_definition"))
    unused = defined.join(used, ["collection_id", "table_name"], "left_anti").withColumn(
        "kind", F.lit("unused_definition"))
    return no_def.unionByName(unused)


def class_examples_sample(classed: DataFrame, per_class: int = 5, seed: int = 17) -> DataFrame:
    """Up to ``per_class`` events per (collection, class), uniformly at random.

    Every event gets a pseudo-random key from a hash of its identity and the
    seed; the events with the smallest keys win, which picks every subset with
    the same chance. The row-number filter lets Spark keep only the first few
    rows per class on the map side (window group limit), so a huge class never
    reaches one task whole.
    """
    ident = F.concat_ws(
        "\u0001", F.col("source"), F.col("file_path"), F.col("line_no").cast("string"),
        F.col("start_time").cast("string"), F.col("sql_text"), F.col("user_name"),
        F.col("thread_id").cast("string"), F.col("query_time_us").cast("string"))
    keyed = classed.withColumn("_r", F.xxhash64(F.lit(seed), ident))
    w = Window.partitionBy("collection_id", "class_id").orderBy("_r", "source", "file_path", "line_no", "sql_text")
    return (
        keyed.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= per_class)
        .select("collection_id", "class_id", "source", "file_path", "line_no", "start_time", "sql_text")
    )
