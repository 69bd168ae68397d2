"""Alerts for patients whose predicted risk becomes severe as files arrive.

Delivered files count one after another, by arrival and name. After each file
every patient with a new event in it is scored over the record so far, and an
alert is raised when the risk passes the threshold that it did not pass before.

A margin is a sum over events, so a day of a patient's record is kept as what
it adds to the margin of each model. It counts from the file that brings it to
the first file that moves the patient's last day out of its reach. Running sums
of these changes score all files at once. They are decimal, so that days which
have left leave nothing behind.

A micro-batch rescores its patients from the earliest file it brings lines of,
and the latest score of a patient and file counts. The alerts are therefore the
same however lines are grouped, late ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators.scoring import MAX_BROADCAST_WEIGHTS, bounded_broadcast, clean_weights
from cohortlab.sources import landing as land
from cohortlab.sources.workspace import write_and_read
from cohortlab.streaming.jobs import _batch_committed, _commit_batch, _run_committed, run_available

WINDOW_DAYS = 2000
GAIN_TYPE = "decimal(28,18)"
SCORES_SCHEMA = (
    "patient_id long, feed_file string, arrived_at timestamp, previous_probability double, probability double, batch_id long")
REPORTS_SCHEMA = T.StructType([*(f for f in land.OUTCOME_LINES_SCHEMA if f.name != "run_id"),
                               T.StructField("batch_id", T.LongType())])


def event_gains(dictionary: DataFrame, members: DataFrame, weights: DataFrame) -> DataFrame:
    """``event_id`` and one ``gain_`` column per model: what one event with that
    code adds to the model's margin."""
    models = sorted(r[0] for r in members.select("model_id").distinct().collect())
    by_idx = clean_weights(weights).groupBy("idx").pivot("model_id", models).agg(F.first("weight"))
    gains = [(F.coalesce(F.col(f"`{m}`"), F.lit(0.0)) / F.col("max_value")).cast(GAIN_TYPE).alias(f"gain_{i}")
             for i, m in enumerate(models)]
    return dictionary.join(by_idx, "idx", "left").select("event_id", *gains)


def daily_gains(events: DataFrame, gains: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``event_date`` and what the events of that day add to each
    margin. Days without a value or known code stay, with zeros."""
    codes = bounded_broadcast(gains.withColumnRenamed("event_id", "code"), MAX_BROADCAST_WEIGHTS)
    counts = (F.col("event_id") == F.col("code")) & F.col("value").isNotNull() & F.col("event_date").isNotNull()
    return events.join(codes, counts, "left").groupBy(*keys, "event_date").agg(
        *(F.coalesce(F.sum(g), F.lit(0)).cast(GAIN_TYPE).alias(g) for g in gains.columns[1:]))


def score_after_each_file(record: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """``patient_id, feed_file, arrived_at, previous_probability, probability``
    for every file with events of a patient. ``record`` holds daily gains per
    file; events known before all files have none."""
    gains = [c for c in record.columns if c.startswith("gain_")]
    patient = Window.partitionBy("patient_id")
    in_order = patient.orderBy("arrived_at", "feed_file")
    steps = record.withColumn("step", F.dense_rank().over(in_order)).withColumn("last_date", F.max("event_date").over(in_order))

    # Every day looks for the first step whose last day lies beyond its reach.
    marks = F.array(
        F.struct((F.unix_date("event_date") + window_days).alias("day"), F.lit(None).cast("int").alias("reached")),
        F.struct(F.unix_date("last_date").alias("day"), F.col("step").alias("reached")),
    )
    beyond = patient.orderBy(F.col("day").desc()).rangeBetween(Window.unboundedPreceding, -1)
    days = steps.select("*", F.inline(marks)).withColumn("leaves", F.min("reached").over(beyond)).where("reached IS NULL")

    counts = F.col("leaves").isNull() | (F.col("leaves") > F.col("step"))
    changes = F.array(
        F.struct(F.col("step").alias("at"), F.col("feed_file").alias("file"), F.col("arrived_at").alias("arrival"),
                 *(F.when(counts, F.col(g)).otherwise(F.lit(0).cast(GAIN_TYPE)).alias(f"new_{g}") for g in gains)),
        F.struct(F.when(counts, F.col("leaves")).alias("at"), F.lit(None).cast("string").alias("file"),
                 F.lit(None).cast("timestamp").alias("arrival"), *((-F.col(g)).cast(GAIN_TYPE).alias(f"new_{g}") for g in gains)),
    )
    by_step = days.select("patient_id", F.inline(changes)).where("at IS NOT NULL").groupBy("patient_id", "at").agg(
        F.max("file").alias("feed_file"), F.max("arrival").alias("arrived_at"), *(F.sum(f"new_{g}").alias(g) for g in gains))

    so_far = patient.orderBy("at")
    members = [1 / (1 + F.exp(-F.sum(g).over(so_far).cast("double"))) for g in gains]
    return (
        by_step.withColumn("probability", sum(members[1:], members[0]) / len(members))
        .withColumn("previous_probability", F.lag("probability").over(so_far))
        .where("feed_file IS NOT NULL")
        .select("patient_id", "feed_file", "arrived_at", "previous_probability", "probability")
    )


def risk_alerts_stream(lines: DataFrame, history: DataFrame, outcomes: DataFrame, gains: DataFrame, table_dir: str,
                       checkpoint: str) -> None:
    """Adds delivered events to the records at ``table_dir`` and scores their
    patients. The first start stores ``history`` there, reduced to daily gains.
    Patients in ``outcomes`` are not scored. Invalid lines are kept with their
    reason, and lines met before change nothing."""
    spark = history.sparkSession
    stored = f"{table_dir}/history"
    if not land._exists(spark, f"{stored}/_SUCCESS"):
        daily_gains(history, gains, ["patient_id"]).write.mode("overwrite").parquet(stored)

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _batch_committed(spark, table_dir, batch_id):
            return
        run_id = f"batch-{batch_id:012d}"
        if not _run_committed(spark, table_dir, run_id):
            land.ingest_event_lines(batch, table_dir, run_id)
        reports = land.distinct_lines(batch, "mortality")
        known = _reports(spark, table_dir, reports.select("feed_file").distinct(), but=batch_id)
        land.parse_outcome_lines(land.without_known(reports, known)).select(*REPORTS_SCHEMA.fieldNames()[:-1]).write.mode(
            "overwrite").parquet(f"{table_dir}/reports/batch_id={batch_id}")

        events = land.committed_rows(spark, table_dir, "runs", land.RUN_SCHEMA).where("status = 'valid'")
        touched = write_and_read(
            events.where(F.col("run_id") == run_id).groupBy("patient_id")
            .agg(F.min(F.struct("arrived_at", "feed_file")).alias("since"))
            .join(outcomes, "patient_id", "left_anti"),
            f"{table_dir}/touched/batch_id={batch_id}", "overwrite",
        )
        delivered = daily_gains(events.join(touched, "patient_id", "left_semi"), gains, ["patient_id", "arrived_at", "feed_file"])
        before = spark.read.parquet(stored).join(touched, "patient_id", "left_semi")
        scores = score_after_each_file(delivered.unionByName(before, allowMissingColumns=True))
        scores.join(touched, "patient_id").where(F.struct("arrived_at", "feed_file") >= F.col("since")).drop("since").write.mode(
            "overwrite").parquet(f"{table_dir}/scores/batch_id={batch_id}")
        _commit_batch(batch, table_dir, batch_id)

    run_available(lines, each, checkpoint)


def _reports(spark: SparkSession, table_dir: str, files: DataFrame | None = None, but: int | None = None) -> DataFrame:
    """Delivered outcome lines of committed micro-batches, rejects included."""
    return land.committed_rows(spark, table_dir, "reports", REPORTS_SCHEMA, files, ledger="_batches", run="batch_id", but=but)


def read_alerts(spark: SparkSession, table_dir: str, threshold: float = 0.5) -> DataFrame:
    """``patient_id, feed_file, previous_probability, probability`` per alert.
    Nobody is alerted whose death an earlier file reports."""
    scores = land.committed_rows(spark, table_dir, "scores", SCORES_SCHEMA, ledger="_batches", run="batch_id")
    latest = scores.groupBy("patient_id", "feed_file").agg(
        F.max_by(F.struct("arrived_at", "previous_probability", "probability"), "batch_id").alias("score")
    ).select("patient_id", "feed_file", "score.*")
    deaths = _reports(spark, table_dir).where("reason IS NULL").groupBy("patient_id").agg(
        F.min(F.struct("arrived_at", "feed_file")).alias("reported"))
    before = F.col("previous_probability")
    raised = latest.where((F.col("probability") > threshold) & (before.isNull() | (before <= threshold)))
    alive = F.col("reported").isNull() | (F.col("reported") >= F.struct("arrived_at", "feed_file"))
    return raised.join(deaths, "patient_id", "left").where(alive).select(
        "patient_id", "feed_file", "previous_probability", "probability")
