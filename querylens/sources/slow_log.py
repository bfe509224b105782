"""Slow-query logs: text files landed line by line, and table-form exports.

Text logs arrive as ``slow_log_lines(collection_id, file_path, line_no, line)``.
A record starts at a ``# User@Host:`` line and runs up to the next such line, a
``# Time:`` line, a server banner or the end of the file. Its header lines
carry timing and rows, an optional ``use db;`` and ``SET timestamp=N;``, and the
statement follows, possibly over several lines.

Parsing never looks at a whole file at once: long files are cut into segments
between two records. :func:`log_pieces` puts the lines of a segment in order and
cuts them into pieces, one per record, and :func:`log_records` reads the fields of
each record from its text. So the costly steps run once per record, not once per
line. What a record depends on from earlier segments is carried forward. A record
that spans a file split is neither lost nor doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querylens.operators.sequence import BLOCK, with_block
from querylens.tables import check_schema

FILE_KEYS = ["collection_id", "file_path"]
#: Lines of a segment, which a task holds in memory as a whole.
BLOCK_LINES = 1 << 12

_USE = r"(?i)^use\s+(\S+?)\s*;\s*$"
_SET_TS = r"^SET timestamp=([0-9]+);"
_SCHEMA = r"(?:^|\s)Schema: (\S+)"

# The same within the text of a record, whose lines are joined by newlines.
_BLANK = r"[ \t\x0B\f\r]"
_USE_LINE = rf"(?i:use){_BLANK}+(\S+?){_BLANK}*;{_BLANK}*(?=\n|\z)"
_SCHEMA_LINE = rf"# (?!Query_time:|administrator command:)(?:[^\n]*?{_BLANK})??(?<=\s)Schema: (\S+)"
_SET_LINE = r"\nSET timestamp=([0-9]+);"
# A piece begins with its kind and line number; a line without text keeps its place.
_PIECE, _NO_TEXT = "\u0001", "\u0002"


def banner_line(line: Column) -> Column:
    """Server start banner: the version line, the port line and the column header."""
    return (
        (line.contains(", Version: ") & line.contains("started with:"))
        | line.startswith("Tcp port:")
        | (line.startswith("Time") & line.rlike(r"^Time\s+Id"))
    )


def line_kind(line: Column) -> Column:
    return (
        F.when(line.startswith("# User@Host: "), F.lit("uh"))
        .when(line.startswith("# Time:"), F.lit("time"))
        .when(line.startswith("# Query_time:"), F.lit("qt"))
        .when(line.startswith("# administrator command:"), F.lit("admin"))
        .when(line.startswith("# "), F.lit("hdr"))
        .when(banner_line(line), F.lit("banner"))
        .when(line.rlike(_USE), F.lit("use"))
        .when(line.rlike(_SET_TS), F.lit("set"))
        .otherwise(F.lit("text"))
    )


ALL_STATE = ("rec", "prior_db", "seen_record", "seen_hash")


def ends_record(line: Column) -> Column:
    """Lines that end the record before them: a User@Host or time line, or a banner."""
    return line.startswith("# User@Host: ") | line.startswith("# Time:") | (~line.startswith("# ") & banner_line(line))


def database_choice(line: Column) -> Column:
    """The database that a line chooses for the records after it: '' for a banner, NULL for other lines."""
    header = line.contains("Schema: ") & ~(line.startswith("# User@Host: ") | line.startswith("# Time:") | line.startswith(
        "# Query_time:") | line.startswith("# administrator command:"))
    return (F.when(line.startswith("# "), F.when(header, _found(line, _SCHEMA)))
            .when(banner_line(line), F.lit(""))
            .when(line.startswith("u") | line.startswith("U"), _found(line, _USE)))


def _found(text: Column, pattern: str, group: int = 1) -> Column:
    """What a group of the pattern's first match holds; NULL without any."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def with_segments(lines: DataFrame, block_lines: int) -> tuple[DataFrame, DataFrame]:
    """Lines with the segment of their file (``BLOCK``), and the segments of files that have several.

    A new segment begins at the first line of each block of ``block_lines`` lines that
    ends a record, so no record spans two of them. The broadcast table has one row per
    block behind a file's first.
    """
    no = F.col("line_no")
    later = with_block(lines.where(no >= block_lines), "line_no", block_lines)
    starts = later.groupBy(*FILE_KEYS, BLOCK).agg(F.min(F.when(ends_record(F.col("line")), no)).alias("_start"))
    before = Window.partitionBy(*FILE_KEYS).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_earlier", F.last("_start", ignorenulls=True).over(before))
    segment = F.when(no >= F.col("_start"), F.col("_start")).otherwise(F.coalesce("_earlier", F.lit(0))).cast("bigint")
    found = with_block(lines, "line_no", block_lines).join(F.broadcast(starts), [*FILE_KEYS, BLOCK], "left")
    several = starts.select(*FILE_KEYS, F.explode(F.array(F.lit(0).cast("bigint"), F.col("_start").cast("bigint"))).alias(BLOCK))
    return found.select(*FILE_KEYS, "line_no", "line", segment.alias(BLOCK)), several.where(F.col(BLOCK).isNotNull()).distinct()


def log_structure(slow_log_lines: DataFrame, block_lines: int = BLOCK_LINES,
                  state: tuple[str, ...] = ALL_STATE) -> DataFrame:
    """Distinct lines with their kind and the per-file state at each line.

    Added columns: ``kind``; ``rec`` (line_no of the record's User@Host line,
    NULL or negative outside records); ``prior_db`` (database of the latest
    ``use``/``Schema:`` line since the last banner, '' right after a banner);
    ``seen_record`` and ``seen_hash`` (a User@Host line, or any '# ' line, occurs
    at or before this one).

    The lines are shuffled once, by segment. What earlier segments of a file leave
    behind comes from one row per segment, made only for files that have several.
    """
    lines, segments = with_segments(slow_log_lines.select(*FILE_KEYS, "line_no", "line"), block_lines)
    long_files = segments.select(*FILE_KEYS).distinct()
    kind, line, no = F.col("kind"), F.col("line"), F.col("line_no")
    schema_db = F.regexp_extract(line, _SCHEMA, 1)
    values = {
        "rec": F.when(kind == "uh", no).when(kind.isin("time", "banner"), -no),
        "prior_db": (
            F.when(kind == "use", F.regexp_extract(line, _USE, 1))
            .when((kind == "hdr") & (schema_db != ""), schema_db)
            .when(kind == "banner", F.lit(""))
        ),
        "seen_record": F.when(kind == "uh", F.lit(True)),
        "seen_hash": F.when(line.startswith("# "), F.lit(True)),
    }
    values = {k: v for k, v in values.items() if k in state}
    part = [*FILE_KEYS, BLOCK]
    tails = lines.join(F.broadcast(long_files), FILE_KEYS, "left_semi").withColumn("kind", line_kind(line)).groupBy(*part).agg(*[
        F.max(F.when(v.isNotNull(), F.struct("line_no", v.alias("v"))))["v"].alias(f"_tail_{k}") for k, v in values.items()])
    before = Window.partitionBy(*FILE_KEYS).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select(*part, *[F.last(f"_tail_{k}", ignorenulls=True).over(before).alias(f"_prev_{k}") for k in values])

    order = Window.partitionBy(*part).orderBy("line_no")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    copy = F.lag(F.lit(True)).over(order).isNotNull() & F.lag("line_no").over(order).eqNullSafe(no)
    inside = lines.repartition(*part).withColumn("kind", line_kind(line)).select("*", *[v.alias(f"_src_{k}") for k, v in values.items()]).select(
        *part, "line_no", "line", "kind", copy.alias("_copy"), *[F.last(f"_src_{k}", ignorenulls=True).over(upto).alias(f"_in_{k}") for k in values])
    return inside.where(~F.col("_copy")).join(F.broadcast(carried), part, "left").select(
        *part, "line_no", "line", "kind", *[F.coalesce(f"_in_{k}", f"_prev_{k}").alias(k) for k in values])


def log_pieces(slow_log_lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """The log cut at every line that ends a record, each piece with its lines as one text.

    Columns: file and segment; ``line_no`` of the piece's first line (NULL for what
    stands before the first such line of a segment); ``kind`` (u: a record, t: a time
    line, b: a banner); ``text``; ``chosen``, the database that the piece chooses for
    later ones; ``prior_db``, the one chosen before it.

    The lines are shuffled once, by segment. Lines that landed twice count once.
    """
    lines, segments = with_segments(slow_log_lines.select(*FILE_KEYS, "line_no", "line"), block_lines)
    line, no, part = F.col("line"), F.col("line_no"), [*FILE_KEYS, BLOCK]
    kind = F.when(line.startswith("# User@Host: "), F.lit("u")).when(line.startswith("# Time:"), F.lit("t")).otherwise(F.lit("b"))
    start = F.when(ends_record(line) & no.isNotNull(), F.concat(F.lit(_PIECE), kind, no.cast("string"), F.lit(" "))).otherwise(F.lit(""))
    marked = lines.select(*part, F.struct("line_no", F.concat(start, F.coalesce(line, F.lit(_NO_TEXT))).alias("line")).alias("_line"))
    ordered = marked.groupBy(*part).agg(F.sort_array(F.collect_list("_line")).alias("_lines"))
    once = F.filter("_lines", lambda x, i: (i == 0) | ~x["line_no"].eqNullSafe(F.get("_lines", i - 1)["line_no"]))
    text = F.concat(F.lit("\n"), F.array_join(F.transform(once, lambda x: x["line"]), "\n"))
    pieces = ordered.select(*part, F.explode(F.split(text, "\n" + _PIECE)).alias("text")).where("text <> ''")
    stray = F.col("text").startswith("\n")
    pieces = pieces.select(
        *part, F.when(~stray, F.substring_index(F.substring("text", 2, 20), " ", 1).try_cast("bigint")).alias("line_no"),
        F.when(~stray, F.substring("text", 1, 1)).alias("kind"), "text")
    last = rf"(?s)^.*\n(?:{_USE_LINE}|{_SCHEMA_LINE})"
    chosen = F.coalesce(_found(F.col("text"), last, 1), _found(F.col("text"), last, 2), F.when(F.col("kind") == "b", F.lit("")))

    tails = lines.join(F.broadcast(segments), part, "left_semi").select(*part, "line_no", database_choice(line).alias("_db")).where(
        "_db is not null").groupBy(*part).agg(F.max(F.struct("line_no", "_db"))["_db"].alias("_db"))
    before = Window.partitionBy(*FILE_KEYS).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = segments.join(tails, part, "left").select(*part, F.last("_db", ignorenulls=True).over(before).alias("_carried"))
    earlier = Window.partitionBy(*part).orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("chosen", chosen).withColumn("_prior", F.last("chosen", ignorenulls=True).over(earlier)).join(
        F.broadcast(carried), part, "left").select(
        *part, "line_no", "kind", "text", "chosen", F.coalesce("_prior", "_carried").alias("prior_db"))


def log_records(pieces: DataFrame) -> DataFrame:
    """One row per record of :func:`log_pieces` with its header fields and statement.

    The statement follows the ``SET timestamp`` line or, without one, the last header line.
    """
    text = F.col("text")
    head = F.regexp_extract(text, rf"(?s)^(.*?)(?:{_SET_LINE}|\z)", 1)
    after_set = F.regexp_extract(text, rf"(?s){_SET_LINE}[^\n]*(.*)\z", 2)
    after_head = F.regexp_extract(text, rf"(?s)^(?:.*\n(?:# (?!administrator command:)|{_USE_LINE}))?[^\n]*(.*)\z", 2)
    split = pieces.where((F.col("kind") == "u") & (F.col("line_no") > 0)).select(
        *FILE_KEYS, "line_no", "prior_db", "text", F.substring_index(text, "\n", 1).alias("_uh"),
        _found(text, r"\n(# Query_time:[^\n]*)").alias("_qt"), _found(text, _SET_LINE).alias("_ts"), head.alias("_head"),
        F.when(text.rlike(_SET_LINE), after_set).otherwise(after_head).alias("_stmt"))
    # Each line of the statement still follows a newline.
    statement = F.replace(F.replace("_stmt", F.lit("\n" + _NO_TEXT), F.lit("")), F.lit("\n# administrator command:"), F.lit("\nadministrator command:"))

    def seconds_us(field: str) -> Column:
        raw = F.regexp_extract(F.col("_qt"), field + r":\s*([0-9]+(?:\.[0-9]+)?)", 1)
        return F.when(raw != "", (raw.try_cast("decimal(30,6)") * 1000000).try_cast("bigint"))

    def count_field(field: str) -> Column:
        return _found(F.col("_qt"), field + r":\s*([0-9]+)").try_cast("bigint")

    return split.select(
        *FILE_KEYS, "line_no",
        (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("bigint").alias("line_count"),
        F.col("_qt").isNotNull().alias("has_timing"),
        (F.col("_stmt") != "").alias("has_statement"),
        F.timestamp_seconds(F.col("_ts").try_cast("bigint")).alias("start_time"),
        F.regexp_extract(F.col("_uh"), r"# User@Host: ([^\[]*)", 1).alias("user_name"),
        F.regexp_extract(F.col("_uh"), r"Id:\s*([0-9]+)", 1).try_cast("bigint").alias("thread_id"),
        seconds_us("Query_time").alias("query_time_us"),
        seconds_us("Lock_time").alias("lock_time_us"),
        count_field("Rows_sent").alias("rows_sent"),
        count_field("Rows_examined").alias("rows_examined"),
        F.coalesce(_found(F.col("_head"), rf"(?s)^.*\n{_USE_LINE}"), _found(text, rf"(?s)^.*\n{_SCHEMA_LINE}"),
                   F.nullif("prior_db", F.lit(""))).alias("db"),
        F.regexp_replace(F.substring(statement, 2, (1 << 31) - 1), r";\z", "").alias("sql_text"),
    )


EVENT_COLUMNS = (
    "collection_id", "file_path", "line_no", "start_time", "user_name", "thread_id",
    "query_time_us", "lock_time_us", "rows_sent", "rows_examined", "db", "sql_text",
)


def parse_slow_log(slow_log_lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One typed row per well-formed record (timing line and statement present)."""
    rec = log_records(log_pieces(slow_log_lines, block_lines))
    return rec.where(F.col("has_timing") & F.col("has_statement")).select(*EVENT_COLUMNS)


def quarantine_rows(slow_log_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Records that cannot become statements, and stray text before a file's first record."""
    bad = records.where(~F.col("has_timing") | ~F.col("has_statement")).select(
        *FILE_KEYS, "line_no",
        F.when(~F.col("has_timing"), F.lit("no_timing")).otherwise(F.lit("no_statement")).alias("reason"),
        F.col("line_count").cast("bigint"),
    )
    line, no = F.col("line"), F.col("line_no")
    record = line.startswith("# User@Host: ")
    stray = (
        slow_log_lines.groupBy(*FILE_KEYS).agg(
            F.min(F.when(record, no)).alias("_record"), F.min(F.when(~ends_record(line), no)).alias("line_no"))
        .where(F.col("line_no").isNotNull() & (F.col("_record").isNull() | (F.col("line_no") < F.col("_record"))))
        .select(*FILE_KEYS, "line_no", F.lit("stray_text").alias("reason"), F.lit(1).cast("bigint").alias("line_count"))
    )
    return bad.unionByName(stray)


def slow_log_quarantine(slow_log_lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    return quarantine_rows(slow_log_lines, log_records(log_pieces(slow_log_lines, block_lines)))


def server_restarts(slow_log_lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Banner lines that follow a '# ' line of the same file: restarts, with the version named."""
    s = log_structure(slow_log_lines, block_lines, ("seen_hash",))
    line = F.col("line")
    is_banner = line.contains(", Version: ") & line.endswith("started with:")
    version = F.trim(F.regexp_extract(line, r", Version: ([^ (]*)", 1))
    return s.where(is_banner & F.col("seen_hash").isNotNull()).select(
        *FILE_KEYS, "line_no", version.alias("banner_version"))


_DURATION = r"^([0-9]{2,}):([0-9]{2}):([0-9]{2})\.([0-9]{6})\z"


def duration_us(c: Column) -> Column:
    """'HH:MM:SS.ffffff' to exact microseconds; NULL for any other form."""
    parts = [F.regexp_extract(c, _DURATION, i).try_cast("bigint") for i in (1, 2, 3, 4)]
    total = ((parts[0] * 60 + parts[1]) * 60 + parts[2]) * 1000000 + parts[3]
    return F.when(c.rlike(_DURATION), total)


def load_slow_log_table(slow_log_rows: DataFrame) -> DataFrame:
    """Table-form slow log typed like parsed records; identical rows count once."""
    rows = check_schema(slow_log_rows, "slow_log_rows").distinct()
    return rows.select(
        "collection_id", "start_time",
        F.substring_index("user_host", "[", 1).alias("user_name"),
        "thread_id",
        duration_us(F.col("query_time")).alias("query_time_us"),
        duration_us(F.col("lock_time")).alias("lock_time_us"),
        "rows_sent", "rows_examined",
        F.when(F.col("db") != "", F.col("db")).alias("db"),
        "sql_text",
    )


UNIFIED_COLUMNS = ("collection_id", "source", *EVENT_COLUMNS[1:])


def unify_events(parsed: DataFrame, table_rows: DataFrame) -> DataFrame:
    """Text-log and table-log statements as one event table (a plain union)."""
    file_side = parsed.withColumn("source", F.lit("file")).select(*UNIFIED_COLUMNS)
    table_side = (
        table_rows.withColumn("source", F.lit("table"))
        .withColumn("file_path", F.lit(None).cast("string"))
        .withColumn("line_no", F.lit(None).cast("bigint"))
        .select(*UNIFIED_COLUMNS)
    )
    return file_side.unionByName(table_side)


def slow_events(slow_log_lines: DataFrame, slow_log_rows: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    return unify_events(parse_slow_log(slow_log_lines, block_lines), load_slow_log_table(slow_log_rows))


__all__ = [
    "BLOCK", "banner_line", "duration_us", "load_slow_log_table", "log_pieces", "log_records", "log_structure",
    "parse_slow_log", "quarantine_rows", "server_restarts", "slow_events", "slow_log_quarantine",
    "unify_events",
]
