"""Data-quality audits of the event and outcome tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.cohorts import EVENT_COLUMNS


def duplicate_event_rows(events: DataFrame) -> DataFrame:
    """Exactly repeated event rows (nulls equal to nulls) and their copies."""
    return (
        events.groupBy(*EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def outcome_conflicts(outcomes: DataFrame, events: DataFrame) -> DataFrame:
    """Patients whose outcome rows disagree: several rows, several dates or a
    null label. Rows with a null patient id are left out."""
    with_events = events.select("patient_id").distinct().withColumn("has_events", F.lit(True))
    per_patient = (
        outcomes.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("outcome_date").alias("n_dates"),
            F.min("outcome_date").alias("first_date"),
            F.max("outcome_date").alias("last_date"),
            F.count(F.when(F.col("label").isNull(), 1)).alias("null_labels"),
        )
        .where((F.col("n_rows") > 1) | (F.col("n_dates") > 1) | (F.col("null_labels") > 0))
    )
    return per_patient.join(with_events, "patient_id", "left").select(
        "patient_id",
        "n_rows",
        "n_dates",
        "first_date",
        "last_date",
        "null_labels",
        F.coalesce(F.col("has_events"), F.lit(False)).alias("has_events"),
    )
