"""Survival curves of patients who are followed for different times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.cohorts import filter_category, patient_outcomes


def follow_up(events: DataFrame, outcomes: DataFrame, category: str = "DIAG") -> DataFrame:
    """``(patient_id, event_id, days, died)``: how long each patient was followed
    after the first event of each code of ``category``, up to death or the last
    event of any kind. Patients who died before that event are left out."""
    dated = events.where(F.col("event_date").isNotNull())
    first = filter_category(dated, category).groupBy("patient_id", "event_id").agg(F.min("event_date").alias("first_date"))
    last = dated.groupBy("patient_id").agg(F.max("event_date").alias("last_date"))
    ends = last.join(patient_outcomes(outcomes), "patient_id", "left").select(
        "patient_id", F.coalesce("outcome_date", "last_date").alias("end_date"), F.col("label").isNotNull().alias("died"))
    days = F.datediff("end_date", "first_date")
    return first.join(ends, "patient_id").select("patient_id", "event_id", days.alias("days"), "died").where("days >= 0")


def kaplan_meier(followed: DataFrame, by: str = "event_id") -> DataFrame:
    """``(by, days, at_risk, deaths, survival)``: one row per group and day on
    which somebody died. Patients count as at risk up to and including the day
    they die or leave. A group has one row per day in its window at most."""
    per_day = followed.groupBy(by, "days").agg(
        F.count(F.lit(1)).alias("ending"), F.count(F.when(F.col("died"), 1)).alias("deaths"))
    still = Window.partitionBy(by).orderBy(F.desc("days"))
    so_far = Window.partitionBy(by).orderBy("days")
    risk = per_day.withColumn("at_risk", F.sum("ending").over(still)).where("deaths > 0")
    survival = F.product(1 - F.col("deaths") / F.col("at_risk")).over(so_far)
    return risk.select(by, "days", "at_risk", "deaths", survival.alias("survival"))
