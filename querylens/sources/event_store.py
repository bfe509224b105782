"""A stored table of parsed slow-log statements that grows with the logs.

Every run takes in only the lines that landed since the last one. For each log
file the store keeps what its next lines depend on: the lines of the record at its
end, which may still go on, and the line that chose the current database. New
lines are parsed behind those, so a run costs what is new, not what is there. Lines
that land again are known by their numbers. If a line lands late, in the
middle of what was parsed already, its file alone is parsed anew.

A run writes into folders of its own, and its list of input files last. Readers
see runs with such a list, so one that stopped midway leaves no trace and its input
is taken in by the next.

====================  =====================================================
``events``            statements of records that are complete
``open``              the statement at the end of a file, replaced when it grows
``tail``              lines that the file's next lines depend on
``seen``              ranges of line numbers that have landed
``files``             one row per file that the run touched
``inputs``            landed files taken in; completes the run
====================  =====================================================
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from querylens.operators.sequence import BLOCK, with_block
from querylens.session import checkpointed, kept, releasing
from querylens.sources import landed_files, slow_log
from querylens.sources.slow_log import FILE_KEYS
from querylens.tables import Landed

LINE_KEYS = [*FILE_KEYS, "line_no"]
_FILE = "collection_id bigint, file_path string"
_EVENT = (f"{_FILE}, line_no bigint, start_time timestamp, user_name string, thread_id bigint, query_time_us bigint, "
          "lock_time_us bigint, rows_sent bigint, rows_examined bigint, db string, sql_text string")
SCHEMAS = {
    "events": _EVENT, "open": _EVENT, "tail": f"{_FILE}, line_no bigint, line string",
    "seen": f"{_FILE}, first bigint, last bigint",
    "files": f"{_FILE}, since bigint, lines bigint, last_line_no bigint, end_db string",
    "inputs": landed_files.FILES_SCHEMA,
}


def line_ranges(lines: DataFrame, known: DataFrame, block_lines: int) -> DataFrame:
    """Ranges (first, last) of consecutive line numbers per file, in ``lines`` and the ranges ``known``.

    Ranges are built within blocks of lines first, so a long file is no single task.
    """
    inside = Window.partitionBy(*FILE_KEYS, BLOCK).orderBy("line_no")
    blocks = with_block(lines, "line_no", block_lines).withColumn("island", F.col("line_no") - F.row_number().over(inside))
    ranges = blocks.groupBy(*FILE_KEYS, BLOCK, "island").agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    in_file = Window.partitionBy(*FILE_KEYS).orderBy("first")
    joined = known.select(*FILE_KEYS, "first", "last").unionByName(ranges.select(*FILE_KEYS, "first", "last")).withColumn(
        "apart", (F.coalesce(F.lag("last").over(in_file), F.lit(-1)) + 1 < F.col("first")).cast("int"))
    return joined.withColumn("number", F.sum("apart").over(in_file)).groupBy(*FILE_KEYS, "number").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


class EventStore:
    """Parsed statements of slow-log files under one folder, kept up to date run by run."""

    def __init__(self, spark: SparkSession, path: str, block_lines: int = slow_log.BLOCK_LINES):
        self.spark, self.path, self.block_lines = spark, path.rstrip("/"), block_lines

    def _all(self, part: str) -> DataFrame:
        schema = f"{SCHEMAS[part]}, run bigint"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{part}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _complete(self, part: str) -> DataFrame:
        return self._all(part).join(self._all("inputs").select("run").distinct(), "run", "left_semi")

    def files(self) -> DataFrame:
        """The latest row of every file, with the ``run`` that wrote it."""
        rows = self._complete("files")
        latest = rows.groupBy(*FILE_KEYS).agg(F.max("run").alias("run"))
        return rows.join(latest, [*FILE_KEYS, "run"])

    def _latest(self, part: str, files: DataFrame) -> DataFrame:
        return self._all(part).join(files.select(*FILE_KEYS, "run"), [*FILE_KEYS, "run"], "left_semi").drop("run")

    def events(self) -> DataFrame:
        """All statements, as a parse of all lines landed so far would give them."""
        files = self.files()
        since = files.select(*FILE_KEYS, "since")
        closed = self._complete("events").join(since, FILE_KEYS).where("run >= since").select(*slow_log.EVENT_COLUMNS)
        return closed.unionByName(self._latest("open", files).select(*slow_log.EVENT_COLUMNS))

    def summary(self) -> DataFrame:
        """One row per file: its lines, statements and their time, and the database in use at its end."""
        totals = self.events().groupBy(*FILE_KEYS).agg(F.count(F.lit(1)).alias("events"), F.sum("query_time_us").alias("time"))
        return self.files().join(totals, FILE_KEYS, "left").select(
            *FILE_KEYS, "lines", "last_line_no", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
            F.coalesce("time", F.lit(0)).cast("bigint").alias("query_time_us"), "end_db")

    def update(self, tables: Landed) -> bool:
        """Take in what landed in ``slow_log_lines`` since the last run; false if nothing did."""
        path = tables.path("slow_log_lines")
        new = checkpointed(landed_files.listed(self.spark, path).join(self._all("inputs"), landed_files.IDENTITY, "left_anti"))
        if new.isEmpty():
            return False
        with releasing():
            self._take(landed_files.read_files(self.spark, "slow_log_lines", path, new), tables["slow_log_lines"], new)
        return True

    def _take(self, lines: DataFrame, landed: DataFrame, inputs: DataFrame) -> None:
        run = time.time_ns() // 1000
        files = checkpointed(self.files())
        seen = self._latest("seen", files)
        fresh = kept(lines.dropDuplicates(LINE_KEYS).join(
            seen, [lines[k].eqNullSafe(seen[k]) for k in FILE_KEYS] + [lines["line_no"].between(seen["first"], seen["last"])], "left_anti"
        ).select(*LINE_KEYS, "line"))
        old = files.select(*FILE_KEYS, "since", F.col("last_line_no").alias("upto"))
        touched = checkpointed(fresh.groupBy(*FILE_KEYS).agg(
            F.min("line_no").alias("lowest"), F.max("line_no").alias("highest"), F.count(F.lit(1)).alias("new_lines")).join(old, FILE_KEYS, "left")
            .withColumn("late", F.coalesce(F.col("lowest") <= F.col("upto"), F.lit(False))))
        late = touched.where("late").select(*FILE_KEYS)
        grown = touched.where("not late").select(*FILE_KEYS)
        pool = self._latest("tail", files).join(grown, FILE_KEYS, "left_semi").unionByName(fresh.join(grown, FILE_KEYS, "left_semi"))
        if not late.isEmpty():
            pool = pool.unionByName(landed.select(*LINE_KEYS, "line").join(late, FILE_KEYS, "left_semi"))

        pieces = kept(slow_log.log_pieces(pool, self.block_lines))
        no = F.col("line_no")
        # Pieces that stand before a file's first record have no line number.
        ends = pieces.groupBy(*FILE_KEYS).agg(F.max(F.when(no.isNotNull(), F.struct("line_no", "kind"))).alias("border"), F.max(
            F.struct(F.coalesce(no, F.lit(0)).alias("line_no"), F.coalesce("chosen", "prior_db").alias("db")))["db"].alias("db")).join(
            pool.groupBy(*FILE_KEYS).agg(F.max("line_no").alias("last_no")), FILE_KEYS)
        # From this line on the file may go on; without an open record, behind its last line.
        ends = checkpointed(ends.select(*FILE_KEYS, F.when(F.col("border.kind") == "u", F.col("border.line_no")).otherwise(
            F.col("last_no") + 1).alias("open_from"), F.nullif("db", F.lit("")).alias("end_db")))
        statements = kept(slow_log.log_records(pieces).where("has_timing and has_statement").join(ends.select(*FILE_KEYS, "open_from"), FILE_KEYS))
        held = pool.join(ends.select(*FILE_KEYS, "open_from"), FILE_KEYS)
        chooses = held.where((no < F.col("open_from")) & slow_log.database_choice(F.col("line")).isNotNull()).groupBy(*FILE_KEYS).agg(
            F.max(F.struct("line_no", "line")).alias("last")).select(*FILE_KEYS, "last.*")
        known = self._latest("seen", files).join(touched.select(*FILE_KEYS), FILE_KEYS, "left_semi")
        ranges = checkpointed(line_ranges(fresh, known, self.block_lines))
        size = ranges.groupBy(*FILE_KEYS).agg(F.sum(F.col("last") - F.col("first") + 1).alias("lines"), F.max("last").alias("last_line_no"))
        parts = {
            "events": statements.where(no < F.col("open_from")).select(*slow_log.EVENT_COLUMNS),
            "open": statements.where(no >= F.col("open_from")).select(*slow_log.EVENT_COLUMNS),
            "tail": held.where(no >= F.col("open_from")).select(*LINE_KEYS, "line").dropDuplicates(LINE_KEYS).unionByName(chooses),
            "seen": ranges,
            "files": touched.join(ends, FILE_KEYS).join(size, FILE_KEYS).select(
                *FILE_KEYS, F.when(F.col("late") | F.col("since").isNull(), F.lit(run)).otherwise(F.col("since")).alias("since"),
                "lines", "last_line_no", "end_db"),
            "inputs": inputs.coalesce(1),  # last: it completes the run
        }
        for part, rows in parts.items():
            rows.write.parquet(f"{self.path}/{part}/run={run}")
