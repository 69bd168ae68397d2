"""Delivered CSV lines: strict parsing, quarantine and exactly-once loading.

A landing row is one text line of a delivered file, keyed by ``(feed_file,
line_no)``; rows sharing that key are copies from a re-delivery. Parsing is
column expressions only: a quote-aware split on commas, unquoting, strict
integer, date and number checks, and the first failing check as the reject
reason.

Loads are exactly-once through a ledger. Each run writes its rows under its
own folder, then appends one ledger row per file it met; readers see only runs
named in the ledger. A run that stops before its ledger append leaves a folder
nobody reads, and its lines are loaded again by the next run. Lines already
loaded or rejected are recognised one by one, so a file may arrive in parts, in
any order, and a restart neither loses nor repeats lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import strict_date, strict_double, strict_long
from cohortlab.sources.workspace import write_and_read

# Fields are read by Spark's CSV parser (double-quote quoting, doubled
# quotes inside, white space kept). A mark added after the last field shows
# how many fields the parser found.
_END_MARK = "\x01"
_CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}

EVENT_FIELDS = 5
OUTCOME_FIELDS = 3

EVENT_REASONS = ("blank", "header", "field_count", "bad_patient_id", "bad_date", "bad_value")


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def trim_space(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def csv_fields(line: Column, n: int) -> Column:
    """The first ``n`` fields of one CSV line as ``f1`` to ``fn`` (empty and
    missing ones are null), and an ``end`` that holds the end mark only when
    there are exactly ``n``."""
    schema = "".join(f"f{i} string, " for i in range(1, n + 1)) + "end string"
    return F.from_csv(F.concat(line, F.lit("," + _END_MARK)), schema, _CSV_OPTIONS)


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Typed events plus ``reason`` (null when valid) for each line. Adds
    ``patient_id``, ``event_id``, ``event_description``, ``event_date``,
    ``value``; codes and descriptions are kept as written (empty is null),
    numbers and dates are checked after trimming."""
    staged = lines.withColumn("_text", strip_cr(F.col("line"))).withColumn(
        "_csv", csv_fields(F.col("_text"), EVENT_FIELDS))

    def field(i: int) -> Column:
        return F.col(f"_csv.f{i}")

    pid_t = F.coalesce(trim_space(field(1)), F.lit(""))
    date_t = F.coalesce(trim_space(field(4)), F.lit(""))
    value_t = F.coalesce(trim_space(field(5)), F.lit(""))
    pid = strict_long(pid_t)
    day = strict_date(date_t)
    value = strict_double(value_t)
    reason = (
        F.when(trim_space(F.col("_text")) == "", F.lit("blank"))
        .when(pid_t == "patient_id", F.lit("header"))
        .when(~F.col("_csv.end").eqNullSafe(F.lit(_END_MARK)), F.lit("field_count"))
        .when(pid.isNull(), F.lit("bad_patient_id"))
        .when(day.isNull(), F.lit("bad_date"))
        .when((value_t != "") & value.isNull(), F.lit("bad_value"))
    )
    staged = staged.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return staged.select(
        *lines.columns,
        "reason",
        F.when(valid, pid).alias("patient_id"),
        F.when(valid, F.nullif(field(2), F.lit(""))).alias("event_id"),
        F.when(valid, F.nullif(field(3), F.lit(""))).alias("event_description"),
        F.when(valid, day).alias("event_date"),
        F.when(valid, value).alias("value"),
    )


def parse_outcome_lines(lines: DataFrame) -> DataFrame:
    """Outcome lines split on bare commas: three fields, an integer patient
    id and a real ``yyyy-MM-dd`` date (trimmed). The label field may hold
    anything, as any outcome row means death."""
    text = strip_cr(F.col("line"))
    parts = F.split(text, ",", -1)
    pid = strict_long(trim_space(F.element_at(parts, 1)))
    day = strict_date(trim_space(F.element_at(parts, 2)))
    reason = (
        F.when(trim_space(text) == "", F.lit("blank"))
        .when(F.size(parts) != OUTCOME_FIELDS, F.lit("field_count"))
        .when(pid.isNull(), F.lit("bad_patient_id"))
        .when(day.isNull(), F.lit("bad_date"))
    )
    return lines.select(
        "*",
        reason.alias("reason"),
        F.when(reason.isNull(), pid).alias("patient_id"),
        F.when(reason.isNull(), day).alias("outcome_date"),
    )


def distinct_lines(landing: DataFrame, kind: str) -> DataFrame:
    return landing.where(F.col("kind") == kind).dropDuplicates(["feed_file", "line_no"])


# --- ledger -----------------------------------------------------------------

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    path = f"{table_dir}/_ledger"
    if _exists(spark, path):
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def _commit(spark: SparkSession, table_dir: str, files: DataFrame, run_id: str, version: int) -> None:
    files.select(
        "feed_file",
        F.lit(run_id).alias("run_id"),
        F.lit(version).cast("bigint").alias("version"),
        F.current_timestamp().alias("committed_at"),
    ).write.mode("append").parquet(f"{table_dir}/_ledger")


#: Files named in a filter, which skips others while reading; more are joined.
NAMED_FILES = 1000


def _only_files(files: DataFrame | None) -> Callable[[DataFrame], DataFrame]:
    """Keeps rows of the given files, or all without any given."""
    if files is None:
        return lambda rows: rows
    names = [r[0] for r in files.limit(NAMED_FILES + 1).collect()]
    if len(names) > NAMED_FILES:
        return lambda rows: rows.join(files, "feed_file", "left_semi")
    return lambda rows: rows.where(F.col("feed_file").isin(names))


def committed_rows(spark: SparkSession, table_dir: str, folder: str, schema: T.StructType | str,
                   files: DataFrame | None = None, ledger: str = "_ledger", run: str = "run_id",
                   but: str | int | None = None) -> DataFrame:
    """Rows under ``folder`` of the runs that the ledger names: the latest
    compacted version and the runs since. With ``files`` (distinct ``feed_file``),
    only rows of those, reading only runs that met them. ``schema`` includes the
    folder's partition columns; compacted rows have no run. ``but`` leaves out a
    run that is being written again."""
    if not _exists(spark, f"{table_dir}/{ledger}"):
        return spark.createDataFrame([], schema)
    only = _only_files(files)
    runs = only(spark.read.parquet(f"{table_dir}/{ledger}"))
    version, compacted = _compacted(spark, table_dir, folder)
    ids = [r[0] for r in runs.select(run).distinct().collect() if str(r[0]) not in compacted and r[0] != but]
    rows = spark.createDataFrame([], schema)
    if ids:
        paths = [f"{table_dir}/{folder}/{run}={i}" for i in ids]
        rows = spark.read.schema(schema).option("basePath", f"{table_dir}/{folder}").parquet(*paths)
    if version:
        stored = spark.read.schema(schema).parquet(f"{table_dir}/_compacted/{folder}/{version}")
        rows = stored.unionByName(rows) if ids else stored
    return only(rows)


COMPACTIONS_SCHEMA = "folder string, version long, path string, run string"


def _compacted(spark: SparkSession, table_dir: str, folder: str) -> tuple[str | None, set[str]]:
    """Path of the latest compacted version, and the runs that it holds."""
    if not _exists(spark, f"{table_dir}/_compactions"):
        return None, set()
    known = spark.read.schema(COMPACTIONS_SCHEMA).parquet(f"{table_dir}/_compactions").where(F.col("folder") == folder)
    latest = known.agg(F.max(F.struct("version", "path"))).first()[0]
    if latest is None:
        return None, set()
    return latest["path"], {r[0] for r in known.where(F.col("path") == latest["path"]).select("run").collect()}


def compact_runs(spark: SparkSession, table_dir: str, folder: str, schema: T.StructType, order: list[str],
                 merge: Callable[[DataFrame], DataFrame] = lambda rows: rows, ledger: str = "_ledger",
                 run: str = "run_id") -> int:
    """Writes all committed runs of ``folder`` as one version, sorted by ``order``
    after ``merge``, and returns how many runs it holds. Readers open it instead of
    those runs once it is named in ``_compactions``, so a compaction that stops
    halfway changes nothing. The folders of the runs stay."""
    runs = {str(r[0]) for r in spark.read.parquet(f"{table_dir}/{ledger}").select(run).distinct().collect()}
    _, before = _compacted(spark, table_dir, folder)
    path = uuid.uuid4().hex
    rows = merge(committed_rows(spark, table_dir, folder, schema, ledger=ledger, run=run)).drop(run)
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{table_dir}/_compacted/{folder}/{path}")
    held = sorted(runs | before)
    spark.createDataFrame([(folder, len(held), path, r) for r in held], COMPACTIONS_SCHEMA).coalesce(1).write.mode(
        "append").parquet(f"{table_dir}/_compactions")
    return len(held)


def without_known(lines: DataFrame, known: DataFrame) -> DataFrame:
    """``lines`` whose ``(feed_file, line_no)`` is not in ``known``."""
    return lines.join(known.select("feed_file", "line_no"), ["feed_file", "line_no"], "left_anti")


# --- event table --------------------------------------------------------------

EVENT_TABLE_COLUMNS = ["feed_file", "line_no", "patient_id", "event_id", "event_description", "event_date", "value"]


RUN_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_description", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def ingest_event_lines(landing: DataFrame, table_dir: str, run_id: str | None = None,
                       before_commit: Callable[[DataFrame], None] | None = None) -> str | None:
    """Load event lines not loaded before in one write: valid rows and rejects
    (with their reason) go to ``runs/run_id=.../status=`` ``valid`` and
    ``rejected``; then the run is committed to the ledger. Returns the run id,
    or None when there was nothing new. A given ``run_id`` (such as a stream's
    batch id) is overwritten if rerun. ``before_commit`` gets the run's rows."""
    spark = landing.sparkSession
    run_id = run_id or uuid.uuid4().hex
    lines = distinct_lines(landing, "events")
    known = committed_rows(spark, table_dir, "runs", RUN_SCHEMA, lines.select("feed_file").distinct(), but=run_id)
    fresh = without_known(lines, known)
    path = f"{table_dir}/runs/run_id={run_id}"
    parsed = parse_event_lines(fresh).select(
        *EVENT_TABLE_COLUMNS, "arrived_at", "line", "reason",
        F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
    )
    parsed.write.mode("overwrite").partitionBy("status").parquet(path)
    run_schema = T.StructType([f for f in RUN_SCHEMA if f.name != "run_id"])
    loaded = spark.read.schema(run_schema).parquet(path)
    if loaded.isEmpty():
        return None
    if before_commit:
        before_commit(loaded)
    _commit(spark, table_dir, loaded.select("feed_file").distinct(), run_id, 0)
    return run_id


def read_event_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The loaded event table: valid rows of committed runs only."""
    return committed_rows(spark, table_dir, "runs", RUN_SCHEMA).where("status = 'valid'").select(*EVENT_TABLE_COLUMNS)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rejected lines of committed runs, with file, line number and reason."""
    return committed_rows(spark, table_dir, "runs", RUN_SCHEMA).where("status = 'rejected'").select(
        "feed_file", "line_no", "arrived_at", "line", "reason")


# --- event log ----------------------------------------------------------------

EVENT_COLUMNS = ["patient_id", "event_id", "event_description", "event_date", "value"]
HISTORY_SCHEMA = T.StructType([f for f in RUN_SCHEMA if f.name in (*EVENT_COLUMNS, "run_id")])


def extend_event_log(history: DataFrame, landing: DataFrame, log_dir: str) -> None:
    """Adds delivered event lines to the event log at ``log_dir``. The first
    call stores ``history`` there; later ones only append lines not loaded
    before, so neither a rerun nor a repeated file adds an event twice."""
    spark = history.sparkSession
    stored = f"{log_dir}/_history"
    if not _exists(spark, stored) or spark.read.schema("run_id string").parquet(stored).isEmpty():
        run_id = uuid.uuid4().hex
        history.select(*EVENT_COLUMNS).write.parquet(f"{log_dir}/history/run_id={run_id}")
        spark.range(1).select(F.lit(run_id).alias("run_id")).write.mode("append").parquet(stored)
    ingest_event_lines(landing, log_dir)


def read_event_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """All events of the log, ``delivered`` telling loaded lines from the history."""
    history = committed_rows(spark, log_dir, "history", HISTORY_SCHEMA, ledger="_history")
    return history.select(*EVENT_COLUMNS, F.lit(False).alias("delivered")).unionByName(
        read_event_table(spark, log_dir).select(*EVENT_COLUMNS, F.lit(True).alias("delivered")))


# --- outcome table ----------------------------------------------------------

OUTCOME_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("outcome_date", T.DateType()),
        T.StructField("label", T.IntegerType()),
    ]
)


def merge_outcomes(current: DataFrame, additions: DataFrame | None = None) -> DataFrame:
    """One row per patient with the earliest death date over both inputs."""
    both = current.select("patient_id", "outcome_date")
    if additions is not None:
        both = both.unionByName(additions.select("patient_id", "outcome_date"))
    return (
        both.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.min("outcome_date").alias("outcome_date"))
        .withColumn("label", F.lit(1))
    )


def read_outcome_table(spark: SparkSession, table_dir: str, base: DataFrame | None = None) -> DataFrame:
    """The latest committed version of the outcome table; before the first
    merge, ``base`` reduced to one row per patient (or nothing)."""
    ledger = read_ledger(spark, table_dir)
    latest = ledger.agg(F.max("version")).first()[0]
    if latest is None:
        start = base if base is not None else spark.createDataFrame([], OUTCOME_TABLE_SCHEMA)
        return merge_outcomes(start)
    run = ledger.where(F.col("version") == latest).select("run_id").first()[0]
    return spark.read.schema(OUTCOME_TABLE_SCHEMA).parquet(f"{table_dir}/versions/run_id={run}")


OUTCOME_LINES_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("outcome_date", T.DateType()),
        T.StructField("run_id", T.StringType()),
    ]
)


def upsert_outcome_lines(landing: DataFrame, table_dir: str, base: DataFrame | None = None) -> str | None:
    """Merge mortality lines not applied before into a new version of the
    outcome table keyed by patient (earliest date wins). All lines are kept,
    invalid ones with their reason, and the version is committed in the ledger.
    Applying the same lines again changes nothing. Returns the run id, or None
    when there was nothing new."""
    spark = landing.sparkSession
    version = (read_ledger(spark, table_dir).agg(F.max("version")).first()[0] or 0) + 1
    lines = distinct_lines(landing, "mortality")
    known = committed_rows(spark, table_dir, "lines", OUTCOME_LINES_SCHEMA, lines.select("feed_file").distinct())
    run_id = uuid.uuid4().hex
    columns = [c for c in OUTCOME_LINES_SCHEMA.fieldNames() if c != "run_id"]
    parsed = write_and_read(
        parse_outcome_lines(without_known(lines, known)).select(*columns), f"{table_dir}/lines/run_id={run_id}"
    )
    if parsed.isEmpty():
        return None
    current = read_outcome_table(spark, table_dir, base)
    merged = merge_outcomes(current, parsed.where(F.col("reason").isNull()))
    merged.write.mode("overwrite").parquet(f"{table_dir}/versions/run_id={run_id}")
    _commit(spark, table_dir, parsed.select("feed_file").distinct(), run_id, version)
    return run_id
