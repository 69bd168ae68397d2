"""Structured Streaming jobs over delivered files.

Every job reads its source with ``readStream`` and writes through
``foreachBatch`` with a checkpoint, so a stopped query resumes after its last
committed micro-batch. Sinks are idempotent per batch id: a batch writes
under its own ``batch_id=N`` folder (overwritten if Spark replays the batch)
and records itself in a ledger only once its output is complete, and readers
consider committed batches only. Together this gives exactly-once results
across restarts, however lines are grouped into micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators import scoring
from cohortlab.sources import landing as land
from cohortlab.sources.svmlight import parse_svm_samples

BATCH_LEDGER_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("feed_file", T.StringType()),
     T.StructField("committed_at", T.TimestampType())]
)


def stream_source(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """A streaming DataFrame over Parquet files at ``path``. A file source
    watches a folder; a single stored file is watched through a glob that
    matches only it."""
    if not path.endswith("/") and os.path.splitext(path)[1] and "[" not in path:
        path = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(stream: DataFrame, each_batch, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, then stop (``availableNow``)."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _batch_committed(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    ledger = _batch_ledger(spark, table_dir)
    return ledger.where(F.col("batch_id") == batch_id).limit(1).count() > 0


def _batch_ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    path = f"{table_dir}/_batches"
    if land._exists(spark, path):
        return spark.read.schema(BATCH_LEDGER_SCHEMA).parquet(path)
    return spark.createDataFrame([], BATCH_LEDGER_SCHEMA)


def _commit_batch(batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Names the batch in the ledger once per delivered file it met, or once
    without a file if it was empty."""
    files = batch.select("feed_file").distinct()
    if files.isEmpty():
        files = batch.sparkSession.range(1).select(F.lit(None).cast("string").alias("feed_file"))
    files.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), "feed_file", F.current_timestamp().alias("committed_at")
    ).coalesce(1).write.mode("append").parquet(f"{table_dir}/_batches")


def _run_committed(spark: SparkSession, table_dir: str, run_id: str) -> bool:
    return not land.read_ledger(spark, table_dir).where(F.col("run_id") == run_id).isEmpty()


# --- event ingestion ----------------------------------------------------------

def ingest_events_stream(lines: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Load delivered event lines from a stream into the event table with
    quarantine. Each micro-batch is one ledger-committed load run named after
    its batch id, so a replayed batch is recognised and skipped."""

    def each(batch: DataFrame, batch_id: int) -> None:
        run_id = f"batch-{batch_id:012d}"
        if not _run_committed(batch.sparkSession, table_dir, run_id):
            land.ingest_event_lines(batch, table_dir, run_id)

    run_available(lines, each, checkpoint)


# --- running patient activity ---------------------------------------------------

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("new_events", T.LongType()),
        T.StructField("first_arrival", T.TimestampType()),
        T.StructField("last_event_date", T.DateType()),
    ]
)


#: Micro-batches after which a stream compacts what it has written.
COMPACT_EVERY = 50
_TOTALS_SCHEMA = T.StructType([*ACTIVITY_SCHEMA, T.StructField("run_id", T.StringType())])


def _sum_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("patient_id").agg(
        F.sum("new_events").alias("new_events"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_event_date").alias("last_event_date"),
    )


def compact_activity(spark: SparkSession, table_dir: str) -> int:
    """Combines the totals of all micro-batches so far into one row per patient."""
    return land.compact_runs(spark, table_dir, "totals", _TOTALS_SCHEMA, ["patient_id"], _sum_totals)


def read_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current totals: those of all committed micro-batches, combined."""
    return _sum_totals(land.committed_rows(spark, table_dir, "totals", _TOTALS_SCHEMA))


def patient_activity_stream(lines: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Run the running totals. Each micro-batch loads the lines not met before,
    however late, and writes the totals of these lines alone, so a batch costs
    what it brings, not the size of the table."""

    def each(batch: DataFrame, batch_id: int) -> None:
        run_id = f"batch-{batch_id:012d}"

        def write_totals(loaded: DataFrame) -> None:
            loaded.where("status = 'valid'").groupBy("patient_id").agg(
                F.count(F.lit(1)).alias("new_events"),
                F.min("arrived_at").alias("first_arrival"),
                F.max("event_date").alias("last_event_date"),
            ).write.mode("overwrite").parquet(f"{table_dir}/totals/run_id={run_id}")

        if not _run_committed(batch.sparkSession, table_dir, run_id):
            land.ingest_event_lines(batch, table_dir, run_id, write_totals)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact_activity(batch.sparkSession, table_dir)

    run_available(lines, each, checkpoint)


# --- scoring arriving samples ---------------------------------------------------

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
    ]
)


def score_samples_stream(lines: DataFrame, registry: DataFrame, weights: DataFrame, table_dir: str,
                         checkpoint: str) -> None:
    """Score each newly arrived distinct sample line with the mean member
    probability of the models in ``registry`` and append the scores, one
    ``batch_id=N`` folder per micro-batch. Lines scored before are left out."""
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _batch_committed(spark, table_dir, batch_id):
            return
        known = read_scores(spark, table_dir, batch.select("feed_file").distinct(), but=batch_id)
        samples = land.without_known(parse_svm_samples(batch), known)
        members = registry.select("model_id").withColumn("ensemble", F.lit("scored"))
        scores = scoring.ensemble_scores(samples, ["feed_file", "line_no"], members, weights,
                                         carry_cols=["arrived_at", "label"])
        scores.select(*SCORE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
            f"{table_dir}/scores/batch_id={batch_id}"
        )
        _commit_batch(batch, table_dir, batch_id)

    run_available(lines, each, checkpoint)


def read_scores(spark: SparkSession, table_dir: str, files: DataFrame | None = None, but: int | None = None) -> DataFrame:
    """Scores of all committed micro-batches, or only those of ``files``, except
    of one that is being written."""
    schema = T.StructType([*SCORE_SCHEMA, T.StructField("batch_id", T.LongType())])
    return land.committed_rows(spark, table_dir, "scores", schema, files, ledger="_batches", run="batch_id", but=but).select(
        *SCORE_SCHEMA.fieldNames())
