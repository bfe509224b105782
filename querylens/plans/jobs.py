"""End-to-end review jobs over a folder of landed tables.

:class:`Review` builds each intermediate result once (persisted when several
outputs read it) and exposes the review's tables; the job functions write the
shareable outputs, partitioned by collection, under an output folder in the
cluster's shared checkpoint directory unless one is given.
"""

from __future__ import annotations

import time
from functools import cached_property, reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.operators import digest as dg
from querylens.operators import delivery, fleet, masking, metrics, review, servers, summaries
from querylens.session import checkpoint_dir, checkpointed, releasing, stored, work_dir
from querylens.sources import landed_files, sinks, slow_log
from querylens.sources.event_store import EventStore
from querylens.tables import Landed

MEM_DISK = StorageLevel.MEMORY_AND_DISK


def cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and forget its lineage.

    The review reuses a few intermediate tables (events, digest, issues, the
    masked plans) in many outputs. Checkpointing them keeps every later plan
    small, and an executor lost afterwards costs a re-read, not a re-parse.
    """
    return checkpointed(df)
REPORTS = ("general_info", "stats_conf", "optimizer_switch")


class Review:
    """Every table of the review for one set of landed inputs, built on demand."""

    def __init__(self, spark: SparkSession, root: str | None = None, tables: Landed | None = None,
                 block_lines: int = slow_log.BLOCK_LINES):
        self.spark = spark
        self.t = tables or Landed(spark, root)
        self.block_lines = block_lines
        checkpoint_dir(spark)

    # ---- settings
    @cached_property
    def profile(self) -> DataFrame:
        return cut(servers.with_profile(servers.settings_wide(self.t["server_variables"])))

    @cached_property
    def metric_hundredths(self) -> DataFrame:
        counters = metrics.counters_wide(self.t["status_counters"], self.t["statement_counters"])
        return cut(metrics.metric_hundredths(self.profile, counters))

    @cached_property
    def health_metrics(self) -> DataFrame:
        return metrics.as_doubles(self.metric_hundredths)

    @cached_property
    def supported(self) -> DataFrame:
        p = self.profile
        ok = servers.supported_flag(F.col("major_version"))
        return p.select("collection_id", "major_version", ok.alias("supported"),
                        F.when(ok, F.lit(None).cast("string")).when(F.col("major_version").isNull(), "no_version")
                        .otherwise("unsupported_version").alias("reason"))

    @cached_property
    def missing(self) -> DataFrame:
        return servers.missing_variables(self.t["server_variables"])

    @cached_property
    def log_settings(self) -> DataFrame:
        return servers.slow_log_settings_rows(self.profile)

    def reports(self) -> DataFrame:
        texts = metrics.as_texts(self.metric_hundredths)
        general = servers.general_info_rows(self.profile.join(texts, "collection_id", "left"))
        parts = [
            general.withColumn("report", F.lit("general_info")),
            servers.stats_conf_rows(self.profile).withColumn("report", F.lit("stats_conf")),
            servers.optimizer_switch_rows(self.profile).withColumn("report", F.lit("optimizer_switch")),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("collection_id", "report", "position", "name", "value")

    # ---- slow logs
    @cached_property
    def records(self) -> DataFrame:
        return stored(slow_log.log_records(slow_log.log_pieces(self.t["slow_log_lines"], self.block_lines)))

    @cached_property
    def events(self) -> DataFrame:
        parsed = self.records.where(F.col("has_timing") & F.col("has_statement")).select(*slow_log.EVENT_COLUMNS)
        table = slow_log.load_slow_log_table(self.t["slow_log_rows"])
        return slow_log.unify_events(parsed, table)

    @cached_property
    def classed(self) -> DataFrame:
        return stored(dg.add_classes(self.events))

    @cached_property
    def quarantine(self) -> DataFrame:
        return slow_log.quarantine_rows(self.t["slow_log_lines"], self.records)

    @cached_property
    def inventory(self) -> DataFrame:
        return fleet.slow_log_inventory(self.t["collections"], self.t["log_files"], self.t["slow_log_lines"])

    @cached_property
    def empty(self) -> DataFrame:
        return dg.empty_digests(self.t["collections"], self.events)

    @cached_property
    def digest(self) -> DataFrame:
        return cut(dg.query_digest(self.classed))

    @cached_property
    def table_refs(self) -> DataFrame:
        return cut(dg.table_references(self.classed))

    @cached_property
    def schema_info(self) -> DataFrame:
        return dg.schema_info(self.table_refs, self.t["table_definitions"], self.t["server_variables"])

    @cached_property
    def worklist(self) -> DataFrame:
        return dg.explain_worklist(self.classed)

    # ---- plans
    @cached_property
    def dictionary(self) -> DataFrame:
        return cut(masking.literal_dictionary(self.t["plan_lines"]))

    @cached_property
    def masked(self) -> DataFrame:
        return cut(masking.mask_lines(masking.load_plan_text(self.t["plan_lines"]), self.dictionary))

    @cached_property
    def leaks(self) -> DataFrame:
        return masking.leak_check(self.masked, self.dictionary)

    # ---- issues
    @cached_property
    def issues(self) -> DataFrame:
        counters = fleet.counter_validation(self.t["status_counters"], self.t["statement_counters"])
        return cut(review.issues_rows(
            self.t["collections"], self.supported, self.missing, self.inventory, self.log_settings,
            self.empty, counters, self.quarantine,
        ))

    @cached_property
    def passing(self) -> DataFrame:
        return cut(review.passing(self.t["collections"], self.issues))

    def only_passing(self, df: DataFrame) -> DataFrame:
        return df.join(self.passing, "collection_id", "left_semi")

    @cached_property
    def masking_issues(self) -> DataFrame:
        leaked = self.leaks.select("collection_id").distinct()
        return leaked.select("collection_id", F.lit("error").alias("severity"), F.lit("masking_leak").alias("code"),
                             F.lit(None).cast("string").alias("detail"))

    @cached_property
    def all_issues(self) -> DataFrame:
        return cut(self.issues.unionByName(self.masking_issues).distinct())

    @cached_property
    def publishable(self) -> DataFrame:
        return cut(review.passing(self.t["collections"], self.all_issues))

    def without_statements(self) -> Review:
        """This review for outputs that only ask whether records are whole: it stores no fields or texts of them."""
        found = slow_log.log_records(slow_log.log_pieces(self.t["slow_log_lines"], self.block_lines))
        self.records = stored(found.select(*slow_log.FILE_KEYS, "line_no", "line_count", "has_timing", "has_statement"))
        self.events = self.records.where("has_timing and has_statement").select("collection_id").unionByName(
            self.t["slow_log_rows"].select("collection_id"))
        return self

    def with_classes_only(self) -> Review:
        """This review for outputs that read no statement's text: one pass over the logs stores its class in its place."""
        read = ("start_time", "db", *dg.MEASURES, "fingerprint", "class_id")
        whole = F.col("has_timing") & F.col("has_statement")
        found = slow_log.log_records(slow_log.log_pieces(self.t["slow_log_lines"], self.block_lines))
        self.records = stored(dg.add_classes(found.withColumn("sql_text", F.when(whole, F.col("sql_text")))).select(
            *slow_log.FILE_KEYS, "line_no", "line_count", "has_timing", "has_statement", *read))
        table = stored(dg.add_classes(slow_log.load_slow_log_table(self.t["slow_log_rows"])).select("collection_id", *read))
        self.events = self.classed = self.records.where(whole).select("collection_id", *read).unionByName(table)
        return self

    def with_times_only(self) -> Review:
        """This review for outputs that need no more of an event than its collection, class and time."""
        events = slow_log.slow_events(self.t["slow_log_lines"], self.t["slow_log_rows"], self.block_lines)
        classed = dg.add_classes(events.select("collection_id", "sql_text", "query_time_us"))
        self.events = self.classed = stored(classed.select("collection_id", "class_id", "query_time_us"))
        return self

    def summary(self) -> DataFrame:
        return review.collection_summary(self.t["collections"], self.supported, self.inventory, self.classed,
                                         self.missing, self.empty)


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else work_dir(spark, name)


# ------------------------------------------------------------------ job paths

def settings_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate settings, write issues and three quoted CSV reports per passing collection."""
    r = Review(spark, root).without_statements()
    path = _out(spark, out, "settings")
    rows = r.only_passing(r.reports()).persist(MEM_DISK)
    r.issues.write.mode("overwrite").parquet(f"{path}/issues")
    sinks.write_report_csv(rows, f"{path}/reports")
    return rows


def slow_log_digest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse and digest slow logs; write digest JSON, schema lists, worklist (private) and issues."""
    r = Review(spark, root)
    path = _out(spark, out, "digest")
    dig = r.only_passing(r.digest)
    sinks.write_digest_json(dig, f"{path}/shared/digest")
    refs = r.only_passing(r.table_refs)
    (sinks.gathered(refs.select("collection_id", F.col("command").alias("value")).distinct(), "collection_id")
     .sortWithinPartitions("collection_id", "value")
     .write.mode("overwrite").partitionBy("collection_id").text(f"{path}/shared/schema_commands"))
    (sinks.gathered(refs.select("collection_id", F.col("table_name").alias("value")).distinct(), "collection_id")
     .sortWithinPartitions("collection_id", "value")
     .write.mode("overwrite").partitionBy("collection_id").text(f"{path}/shared/table_list"))
    sinks.write_together(r.only_passing(r.schema_info), f"{path}/shared/schema_info")
    sinks.write_together(r.only_passing(r.worklist), f"{path}/private/explain_worklist")
    sinks.write_together(r.quarantine, f"{path}/quarantine")
    r.issues.write.mode("overwrite").parquet(f"{path}/issues")
    return dig.select("collection_id", "class_id", "fingerprint", "query_count", "first_seen", "last_seen",
                      "query_time_us_sum", "query_time_us_p95", "time_share", "rank")


def plan_masking_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Mask plan text per collection; withhold collections whose masked text still leaks."""
    r = Review(spark, root)
    path = _out(spark, out, "masking")
    masked = r.masked.join(r.publishable, "collection_id", "left_semi")
    sinks.write_partitioned(masked, f"{path}/shared/mask_plan_literals")
    r.all_issues.write.mode("overwrite").parquet(f"{path}/issues")
    return masked


def server_change_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write all changes between a server's collections, in one folder per server, and return them."""
    from querylens.operators import changes, workload

    r = Review(spark, root)
    collections = r.t["collections"]
    rows = changes.change_report(
        fleet.config_changes(collections, r.t["server_variables"]), changes.schema_changes(collections, r.t["table_definitions"]),
        changes.plan_changes(collections, r.t["plan_lines"]), workload.new_query_classes(r.classed, collections),
        workload.regressed_query_classes(r.classed, collections))
    path = f"{_out(spark, out, 'changes')}/server_changes"
    sinks.gathered(rows.withColumn("server", F.col("host")), "server").write.mode("overwrite").partitionBy("server").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def query_review_sheet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the worksheet of a slow-query review per passing collection, and return it."""
    r = Review(spark, root).with_classes_only()
    sheet = review.review_sheet(r.only_passing(r.digest), dg.class_references(r.classed), r.schema_info, r.t["plan_lines"])
    path = f"{_out(spark, out, 'review-sheet')}/query_review_sheet"
    sinks.write_partitioned(sheet, path)
    return spark.read.schema(sheet.schema).parquet(path).select(*sheet.columns)


# Raw statements, worklists, samples and unmasked plans are never bundle parts.
def bundle_parts(r: Review) -> dict[str, DataFrame]:
    """Shareable tables of the bundle, each named for the query it holds."""
    reports = r.reports()
    return {
        "general_info_report": reports.where(F.col("report") == "general_info").drop("report"),
        "stats_conf_report": reports.where(F.col("report") == "stats_conf").drop("report"),
        "optimizer_switch_report": reports.where(F.col("report") == "optimizer_switch").drop("report"),
        "query_digest": r.digest.drop("db_list"),
        "table_references": r.table_refs,
        "schema_info": r.schema_info,
        "cost_model_report": servers.cost_model_rows(r.profile, r.t["cost_constants"]),
        "stats_sampling": servers.stats_sampling_rows(r.profile),
        "slow_log_settings": r.log_settings,
        "health_metrics": r.health_metrics,
        "mask_plan_literals": r.masked,
        "issues_report": r.all_issues,
    }


def review_bundle_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the shareable tables of passing collections; one row per (collection, part) written."""
    r = Review(spark, root)
    path = _out(spark, out, "bundle")
    parts = bundle_parts(r)
    counts = []
    for part, df in parts.items():
        kept = df.join(r.publishable, "collection_id", "left_semi")
        sinks.write_partitioned(kept, f"{path}/{part}")
        back = spark.read.schema(kept.schema).parquet(f"{path}/{part}")  # a part may have no rows, thus no files
        counts.append(back.groupBy("collection_id").agg(F.count(F.lit(1)).alias("rows"))
                      .withColumn("part", F.lit(part)))
    grid = r.publishable.select("collection_id", F.explode(F.array(*[F.lit(p) for p in parts])).alias("part"))
    written = counts[0]
    for c in counts[1:]:
        written = written.unionByName(c)
    return grid.join(written, ["collection_id", "part"], "left").select(
        "collection_id", "part", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


# ------------------------------------------------------------ incremental runs

SIGNED_TABLES = (
    "collections", "log_files", "slow_log_lines", "slow_log_rows", "server_variables", "status_counters",
    "statement_counters", "plan_lines", "table_definitions", "cost_constants",
)


def input_signatures(t: Landed) -> DataFrame:
    """Per collection, a signature of every landed row it owns (order-free sums of row hashes)."""
    parts = []
    for name in SIGNED_TABLES:
        df = t[name].distinct()
        h = F.xxhash64(*[F.col(c) for c in df.columns])
        parts.append(df.groupBy("collection_id").agg(
            F.count(F.lit(1)).alias("rows"), F.sum(h.cast("decimal(38,0)")).alias("hash_sum"))
            .select("collection_id", F.concat_ws(":", F.lit(name), "rows", F.col("hash_sum").cast("string")).alias("s")))
    sig = parts[0]
    for p in parts[1:]:
        sig = sig.unionByName(p)
    return sig.groupBy("collection_id").agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list("s")), "|"), 256).alias("signature"))


def _states(r: Review) -> DataFrame:
    cols = r.t["collections"].select("collection_id", "status")
    ok = r.publishable.select("collection_id", F.lit(True).alias("_ok"))
    return cols.join(ok, "collection_id", "left").select(
        "collection_id",
        F.when(F.col("_ok").isNull(), F.lit("rejected"))
        .when(F.col("status") == "deferred", F.lit("deferred")).otherwise(F.lit("published")).alias("state"))


def review_outputs(r: Review) -> dict[str, tuple[str, DataFrame]]:
    """Format and rows of every table that the review's jobs write, the private worklist included.

    Bundle parts cover publishable collections, reports and lists those that pass,
    quarantine and issues all of them.
    """
    digest, refs = r.only_passing(r.digest), r.only_passing(r.table_refs)
    text = lambda column: refs.select("collection_id", F.col(column).alias("value")).distinct()
    outputs = {part: ("parquet", df.join(r.publishable, "collection_id", "left_semi")) for part, df in bundle_parts(r).items()}
    return outputs | {
        "report_lines": ("parquet", sinks.report_lines(r.only_passing(r.reports()))),
        "digest_json": ("json", digest.drop("db_list")),
        "schema_commands": ("text", text("command")), "table_list": ("text", text("table_name")),
        "quarantine": ("parquet", r.quarantine), "issues": ("parquet", r.all_issues),
        "explain_worklist_private": ("parquet", r.only_passing(r.worklist)),
    }


INPUT_FILES = f"table_name string, {landed_files.FILES_SCHEMA}"


def new_inputs(spark: SparkSession, t: Landed, state_dir: str) -> DataFrame:
    """Landed files that no finished run has taken in, by a listing alone."""
    now = reduce(DataFrame.unionByName, (
        landed_files.listed(spark, t.path(name)).withColumn("table_name", F.lit(name)) for name in SIGNED_TABLES))
    return now.join(_stored(spark, f"{state_dir}/inputs", INPUT_FILES), ["table_name", *landed_files.IDENTITY], "left_anti")


def incremental_review(spark: SparkSession, root: str, state_dir: str) -> DataFrame:
    """Review only collections whose landed rows changed since the last run.

    A listing tells which input files are new; without any, nothing is read. Of the
    collections in new files, those whose rows differ from the ledger's signature are
    reviewed. Every output (see :func:`review_outputs`) lies under
    ``state_dir/outputs/<name>``, by generation and collection. A run writes all
    outputs under a new generation first, then the ledger rows that name it, then the
    list of input files. A run stopped at any point leaves the ledger naming complete
    outputs, and the next run redoes the rest. Readers (see
    :func:`incremental_outputs`) take, per collection, the generation of the ledger.
    """
    t = Landed(spark, root)
    files = checkpointed(new_inputs(spark, t, state_dir))
    if files.isEmpty():
        return current_ledger(spark, state_dir).select("collection_id", "state")
    with releasing():
        found = [landed_files.read_files(spark, name, t.path(name), files.where(F.col("table_name") == name)).select("collection_id")
                 for name in SIGNED_TABLES]
        touched = checkpointed(reduce(DataFrame.unionByName, found).distinct())
        signed = input_signatures(_ScopedTables(t, touched))
        ledger = current_ledger(spark, state_dir)
        todo = checkpointed(signed.join(ledger.select("collection_id", "signature"), ["collection_id", "signature"], "left_anti"))
        if not todo.isEmpty():
            generation = _next_generation(ledger)
            r = Review(spark, tables=_ScopedTables(t, todo.select("collection_id")))
            for name, (form, rows) in review_outputs(r).items():
                # A table keeps its collections together in a few files; lists and JSON lines get a folder each.
                folders = ["generation"] if form == "parquet" else ["collection_id", "generation"]
                (sinks.gathered(rows.withColumn("generation", F.lit(generation)), "collection_id").sortWithinPartitions(*folders, "collection_id")
                 .write.mode("append").partitionBy(*folders)
                 .options(**sinks.JSON_TIMES if form == "json" else {}).format(form).save(f"{state_dir}/outputs/{name}"))
            entries = todo.join(_states(r), "collection_id").withColumn("generation", F.lit(generation))
            entries.write.mode("append").parquet(f"{state_dir}/ledger")
        files.select("table_name", *landed_files.IDENTITY).coalesce(1).write.mode("append").parquet(f"{state_dir}/inputs")
    return current_ledger(spark, state_dir).select("collection_id", "state")


class _ScopedTables(Landed):
    """Landed tables restricted to some collection ids."""

    def __init__(self, base: Landed, ids: DataFrame):
        super().__init__(base.spark, base.root, base.layout)
        self.base, self.ids = base, ids

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.base[name].join(self.ids, "collection_id", "left_semi")
        return self._cache[name]


LEDGER_SCHEMA = "collection_id bigint, signature string, state string, generation bigint"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, without rows if no run has written it yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def current_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest ledger row of every collection."""
    raw = _stored(spark, f"{state_dir}/ledger", LEDGER_SCHEMA)
    best = raw.groupBy("collection_id").agg(F.max("generation").alias("generation"))
    return raw.join(best, ["collection_id", "generation"]).select("collection_id", "signature", "state", "generation")


def _next_generation(ledger: DataFrame) -> int:
    """A generation number no earlier run used: later than the ledger and the clock.

    Outputs of a run that stopped before its ledger rows were written carry a
    generation the ledger never names, so readers ignore them.
    """
    top = ledger.agg(F.max("generation")).first()[0]
    return max(int(top or 0) + 1, time.time_ns() // 1000)


def incremental_outputs(spark: SparkSession, state_dir: str, part: str, form: str = "parquet") -> DataFrame:
    """An output table of the incremental review: each collection at its ledger generation."""
    ledger = current_ledger(spark, state_dir).select("collection_id", "generation")
    written = spark.read.format(form).load(f"{state_dir}/outputs/{part}")
    return written.join(ledger, ["collection_id", "generation"], "left_semi").drop("generation")


def incremental_review_restart(spark: SparkSession, root: str) -> DataFrame:
    """Run the incremental review twice over one state folder; the second run finds nothing new."""
    state_dir = work_dir(spark, "incremental")
    incremental_review(spark, root, state_dir)
    return incremental_review(spark, root, state_dir)


def slow_event_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Take newly landed log lines into the stored event table; one row per log file of the store."""
    events = EventStore(spark, _out(spark, store, "event-store"))
    events.update(Landed(spark, root))
    return events.summary()


def log_delivery_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whether each slow-log file arrived whole; writes the list of files to send again."""
    t = Landed(spark, root)
    checked = cut(delivery.log_delivery_check(t["log_files"], t["log_file_ends"], t["slow_log_lines"]))
    checked.where("state = 'incomplete'").write.mode("overwrite").parquet(f"{_out(spark, out, 'log-delivery')}/incomplete_files")
    return checked


def stored_class_summaries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one summary per query class and day; monthly counts, percentiles and users from those alone."""
    t = Landed(spark, root)
    path = f"{_out(spark, out, 'summaries')}/class_days"
    with releasing():
        events = slow_log.slow_events(t["slow_log_lines"], t["slow_log_rows"])
        daily = summaries.daily(dg.add_classes(events.select("sql_text", "start_time", "query_time_us", "user_name")))
        daily.write.partitionBy("day").parquet(path)
    return summaries.monthly(spark.read.schema(daily.schema).parquet(path))


def fleet_review_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Settings, metrics, digest, schema, costs, masking, issues and the bundle, end to end.

    Returns one row per collection: its overview, open errors and warnings, the
    number of bundle parts written with rows, and whether it was published.
    """
    r = Review(spark, root)
    path = _out(spark, out, "fleet-review")
    parts = bundle_parts(r)
    parts["explain_worklist_private"] = r.worklist
    for part, df in parts.items():
        keep = r.passing if part == "explain_worklist_private" else r.publishable
        sinks.write_together(df.join(keep, "collection_id", "left_semi"), f"{path}/{part}")
    written = None
    for part in parts:
        if part == "explain_worklist_private":
            continue
        back = spark.read.schema("collection_id bigint").parquet(f"{path}/{part}").select("collection_id").distinct().withColumn("part", F.lit(part))
        written = back if written is None else written.unionByName(back)
    parts_written = written.groupBy("collection_id").agg(F.count(F.lit(1)).alias("parts_written"))
    counts = r.all_issues.groupBy("collection_id").agg(
        F.count(F.when(F.col("severity") == "error", 1)).alias("open_errors"),
        F.count(F.when(F.col("severity") == "warning", 1)).alias("open_warnings"))
    return (
        r.summary().drop("errors")
        .join(counts, "collection_id", "left").join(parts_written, "collection_id", "left")
        .join(_states(r), "collection_id", "left")
        .select("collection_id", "host", "status", "major_version", "supported", "log_flag", "events", "classes",
                "top_class_id", F.coalesce("open_errors", F.lit(0)).alias("open_errors"),
                F.coalesce("open_warnings", F.lit(0)).alias("open_warnings"),
                F.coalesce("parts_written", F.lit(0)).alias("parts_written"), "state")
    )
