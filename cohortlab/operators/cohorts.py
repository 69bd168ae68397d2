"""Cohort split, labels, index dates and event alignment.

Conventions used throughout:

* An outcome row with a null patient id is ignored (it must never empty a
  cohort the way ``NOT IN`` would).
* Any remaining outcome row makes its patient dead (label 1), whatever the
  stored label; the death date is the patient's earliest outcome date, so
  repeated or conflicting rows never multiply events.
* Event rows are never deduplicated: repeated rows count as events.

Joins go from the (large) event table to patient-sized tables; no broadcast
is forced, so adaptive execution picks broadcast or sort-merge from the real
sizes and splits skewed patients.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import days_between

EVENT_COLUMNS = ["patient_id", "event_id", "event_description", "event_date", "value"]


# Events that one task joins and counts, about; more take more tasks, not more memory.
TASK_EVENTS = 1_000_000


def deal_by_patient(events: DataFrame, patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables dealt by ``patient_id`` into as many parts as the number of
    events asks for. Few events stay as they are: Spark shares them out evenly."""
    parts = math.ceil(events.count() / TASK_EVENTS)
    if parts <= events.sparkSession.sparkContext.defaultParallelism:
        return events, patients
    return events.repartition(parts, "patient_id"), patients.repartition(parts, "patient_id")


def outcome_ids(outcomes: DataFrame) -> DataFrame:
    """Distinct non-null patient ids with an outcome row."""
    return outcomes.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()


def patient_outcomes(outcomes: DataFrame) -> DataFrame:
    """One row per dead patient: earliest outcome date and label 1."""
    return (
        outcomes.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.min("outcome_date").alias("outcome_date"))
        .withColumn("label", F.lit(1))
    )


def with_label(patients: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``label`` (1 dead, 0 alive) to a table keyed by ``patient_id``."""
    dead = outcome_ids(outcomes).withColumn("_dead", F.lit(1))
    return (
        patients.join(dead, "patient_id", "left")
        .withColumn("label", F.coalesce(F.col("_dead"), F.lit(0)).cast("int"))
        .drop("_dead")
    )


def alive_events(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Events of patients with no outcome row (an anti join, so null ids in
    the outcomes cannot empty the result)."""
    return events.join(outcome_ids(outcomes), "patient_id", "left_anti")


def dead_events(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Events of patients with an outcome row, each event once (a semi join,
    so repeated outcome rows do not multiply events)."""
    return events.join(outcome_ids(outcomes), "patient_id", "left_semi")


def union_cohorts(alive: DataFrame, dead: DataFrame) -> DataFrame:
    """Concatenate two cohort tables by column name, keeping duplicates."""
    return alive.unionByName(dead)


def label_events(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every event with its patient's label and death date (null if alive)."""
    return events.join(patient_outcomes(outcomes), "patient_id", "left").select(
        "patient_id",
        "event_id",
        "event_date",
        "value",
        F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("label"),
        "outcome_date",
    )


def patient_labels(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One label per patient: every outcome patient gets 1 (with or without
    events), every other event patient gets 0."""
    dead = outcome_ids(outcomes).withColumn("label", F.lit(1))
    alive = (
        events.select("patient_id")
        .distinct()
        .join(dead.select("patient_id"), "patient_id", "left_anti")
        .withColumn("label", F.lit(0))
    )
    return dead.unionByName(alive)


def index_dates(events: DataFrame, outcomes: DataFrame, prediction_days: int = 30) -> DataFrame:
    """Prediction day per event patient: death minus ``prediction_days`` for
    the dead, else the latest event date (null-valued and uncoded events
    included). Outcome patients without events get no row."""
    last = events.groupBy("patient_id").agg(F.max("event_date").alias("last_event_date"))
    return last.join(patient_outcomes(outcomes), "patient_id", "left").select(
        "patient_id",
        F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("label"),
        F.when(F.col("label").isNotNull(), F.date_sub(F.col("outcome_date"), prediction_days))
        .otherwise(F.col("last_event_date"))
        .alias("index_date"),
        "outcome_date",
    )


def align_events(events: DataFrame, index: DataFrame) -> DataFrame:
    """Every event with its label and ``time_difference`` = index date minus
    event date in days (negative after the index date, null when either date
    is null). Extra columns of ``index`` such as ``outcome_date`` are kept."""
    extra = [c for c in index.columns if c not in ("patient_id", "label", "index_date")]
    return events.join(index, "patient_id", "inner").select(
        "patient_id",
        "event_id",
        "value",
        "label",
        days_between(F.col("index_date"), F.col("event_date")).alias("time_difference"),
        "event_date",
        *extra,
    )


def observation_window(aligned: DataFrame, days: int = 2000, include_future: bool = False) -> DataFrame:
    """Keep events inside the window ending on the index date:
    ``0 <= time_difference <= days`` (both ends inclusive). With
    ``include_future`` the lower bound is dropped, so events after the index
    date (a dead patient's last days) leak into the features."""
    td = F.col("time_difference")
    cond = td <= days if include_future else td.between(0, days)
    return aligned.where(cond)


def inside_earlier_window(days: int, earlier: int) -> F.Column:
    """Whether an aligned event lies in the observation window of ``days`` if
    the dead had their index date ``earlier`` days before the one aligned to."""
    return (F.col("time_difference") - F.col("label") * earlier).between(0, days)


def drop_missing_values(df: DataFrame) -> DataFrame:
    """Drop events with a null value. Apply only after index dates are fixed,
    or alive patients' index dates would move."""
    return df.where(F.col("value").isNotNull())


def fill_missing_values(df: DataFrame, default: float = 0.0) -> DataFrame:
    """Read an absent value as ``default``."""
    return df.withColumn("value", F.coalesce(F.col("value"), F.lit(float(default))))


def filter_category(events: DataFrame, category: str, anchored: bool = True) -> DataFrame:
    """Events whose code starts with ``category`` (case-sensitive, untrimmed).
    ``anchored=False`` matches the text anywhere in the code."""
    code = F.col("event_id")
    cond = code.startswith(category) if anchored else code.contains(category)
    return events.where(cond)


def windowed_events(events: DataFrame, outcomes: DataFrame, days: int = 2000, include_future: bool = False):
    """Index dates from all events, then alignment, the observation window and
    the null-value filter, in that order."""
    index = index_dates(events, outcomes)
    aligned = align_events(*deal_by_patient(events.select("patient_id", "event_id", "event_date", "value"), index))
    return drop_missing_values(observation_window(aligned, days, include_future))


def events_after_index(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Leakage audit: per patient with events after its index date, how many
    such rows there are and how many fall strictly after death."""
    index = index_dates(events, outcomes)
    aligned = align_events(events.select("patient_id", "event_id", "event_date", "value"), index)
    return (
        aligned.groupBy("patient_id", "label")
        .agg(
            F.count(F.when(F.col("time_difference") < 0, 1)).alias("n_after_index"),
            F.count(F.when(F.col("event_date") > F.col("outcome_date"), 1)).alias("n_after_death"),
        )
        .where(F.col("n_after_index") > 0)
        .select("patient_id", "label", "n_after_index", "n_after_death")
    )
