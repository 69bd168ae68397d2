"""Cohort statistics: per-patient profiles and their per-cohort summaries.

The per-patient figures are computed from the event table alone (one
partially aggregated shuffle by patient), and only the resulting
patient-sized table is joined to the outcomes. Repeated rows count, and no
window or null-value filter applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import CATEGORIES, category_of, days_between, hash_uniform
from cohortlab.operators.cohorts import with_label

COHORT_NAMES = {0: "Alive", 1: "Dead"}


def cohort_name(label) -> "F.Column":
    return F.when(label == 1, F.lit(COHORT_NAMES[1])).otherwise(F.lit(COHORT_NAMES[0]))


def patient_profiles(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per event patient: label, ``event_count`` (rows with a code),
    ``event_rows`` (all rows), ``encounter_count`` (distinct dates) and
    ``record_length`` (days from first to last dated event)."""
    prof = events.groupBy("patient_id").agg(
        F.count("event_id").alias("event_count"),
        F.count(F.lit(1)).alias("event_rows"),
        F.count_distinct("event_date").alias("encounter_count"),
        days_between(F.max("event_date"), F.min("event_date")).alias("record_length"),
    )
    return with_label(prof, outcomes)


def event_counts(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    return patient_profiles(events, outcomes).select("patient_id", "label", "event_count")


def encounter_counts(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    return patient_profiles(events, outcomes).select("patient_id", "label", "encounter_count")


def record_lengths(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    return patient_profiles(events, outcomes).select("patient_id", "label", "record_length")


def _summary(profiles: DataFrame, column: str) -> DataFrame:
    return profiles.groupBy("label").agg(
        F.avg(column).cast("double").alias("mean"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
    )


def event_count_stats(profiles: DataFrame) -> DataFrame:
    """Mean, min and max of per-patient coded event counts per cohort."""
    return _summary(profiles, "event_count")


def encounter_count_stats(profiles: DataFrame) -> DataFrame:
    """Mean, min and max of per-patient distinct event days per cohort."""
    return _summary(profiles, "encounter_count")


def record_length_stats(profiles: DataFrame) -> DataFrame:
    """Mean, exact interpolated median, min and max record length per cohort.

    ``percentile`` keeps one counter per distinct length, which is bounded by
    the span of dates rather than by the number of patients."""
    return (
        profiles.where(F.col("record_length").isNotNull())
        .groupBy("label")
        .agg(
            F.avg("record_length").alias("mean"),
            F.percentile(F.col("record_length"), F.lit(0.5)).alias("median"),
            F.min("record_length").cast("int").alias("min"),
            F.max("record_length").cast("int").alias("max"),
        )
    )


def cohort_report(profiles: DataFrame) -> DataFrame:
    """All cohort statistics in one long table: one row per cohort and metric
    with mean, median (record length only), min and max. One aggregation over
    the patient profiles, then an in-row unpivot."""
    agg = profiles.groupBy("label").agg(
        F.avg("event_count").alias("ec_mean"),
        F.min("event_count").alias("ec_min"),
        F.max("event_count").alias("ec_max"),
        F.avg("encounter_count").alias("en_mean"),
        F.min("encounter_count").alias("en_min"),
        F.max("encounter_count").alias("en_max"),
        F.avg("record_length").alias("rl_mean"),
        F.percentile(F.col("record_length"), F.lit(0.5)).alias("rl_median"),
        F.min("record_length").cast("bigint").alias("rl_min"),
        F.max("record_length").cast("bigint").alias("rl_max"),
    )
    no_median = F.lit(None).cast("double")

    def metric(name, mean, median, lo, hi):
        return F.struct(F.lit(name).alias("metric"), mean.cast("double").alias("mean"),
                        median.cast("double").alias("median"), lo.cast("bigint").alias("min"),
                        hi.cast("bigint").alias("max"))

    rows = F.array(
        metric("event_count", F.col("ec_mean"), no_median, F.col("ec_min"), F.col("ec_max")),
        metric("encounter_count", F.col("en_mean"), no_median, F.col("en_min"), F.col("en_max")),
        metric("record_length", F.col("rl_mean"), F.col("rl_median"), F.col("rl_min"), F.col("rl_max")),
    )
    return agg.select(cohort_name(F.col("label")).alias("cohort"), F.inline(rows)).select(
        "cohort",
        "metric",
        F.col("mean").cast("double").alias("mean"),
        F.col("median").cast("double").alias("median"),
        F.col("min").cast("bigint").alias("min"),
        F.col("max").cast("bigint").alias("max"),
    )


def notebook_metrics(profiles: DataFrame) -> DataFrame:
    """Two-row chart table: per cohort, mean/min/max of all event rows and of
    distinct event days per patient."""
    return profiles.groupBy("label").agg(
        F.avg("event_rows").alias("event_mean"),
        F.min("event_rows").alias("event_min"),
        F.max("event_rows").alias("event_max"),
        F.avg("encounter_count").alias("encounter_mean"),
        F.min("encounter_count").alias("encounter_min"),
        F.max("encounter_count").alias("encounter_max"),
    ).select(cohort_name(F.col("label")).alias("cohort"), *[
        F.col(c) for c in ("event_mean", "event_min", "event_max", "encounter_mean", "encounter_min", "encounter_max")
    ])


def patient_code_counts(events: DataFrame) -> DataFrame:
    """Rows per (patient, code), null codes dropped. This pre-aggregation
    shrinks the event table before it meets the outcomes."""
    return events.where(F.col("event_id").isNotNull()).groupBy("patient_id", "event_id").agg(
        F.count(F.lit(1)).alias("n")
    )


def code_patient_counts(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per cohort and exact code: distinct patients and event rows."""
    pc = with_label(patient_code_counts(events), outcomes)
    return pc.groupBy("label", "event_id").agg(
        F.count(F.lit(1)).alias("patients"), F.sum("n").cast("bigint").alias("events")
    )


def top_codes(events: DataFrame, outcomes: DataFrame, k: int = 5, categories=CATEGORIES) -> DataFrame:
    """The ``k`` most frequent codes per cohort and category by occurrences;
    ties go to the smaller code in binary order. The rank filter becomes a
    per-partition group limit, so only ``k`` rows per group are kept early."""
    coded = events.where(category_of(F.col("event_id"), categories).isNotNull()).select("patient_id", "event_id")
    counts = (
        with_label(coded, outcomes)
        .groupBy("label", "event_id")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .withColumn("category", category_of(F.col("event_id"), categories))
    )
    w = Window.partitionBy("label", "category").orderBy(F.desc("event_count"), F.asc("event_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("label", "category", F.col("rank").cast("int").alias("rank"), "event_id", "event_count")
    )


def approx_distinct_patients_per_code(events: DataFrame, outcomes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct patients per (cohort, code) estimated with HyperLogLog++
    sketches, which merge map-side instead of shuffling every patient id."""
    labelled = with_label(events.where(F.col("event_id").isNotNull()).select("patient_id", "event_id"), outcomes)
    return labelled.groupBy("label", "event_id").agg(
        F.approx_count_distinct("patient_id", rsd).cast("bigint").alias("patients")
    )


def approx_record_length_quantiles(profiles: DataFrame, quantiles=(0.1, 0.25, 0.5, 0.75, 0.9),
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate record-length quantiles per cohort (rank error about
    1/``accuracy`` of the cohort size) from mergeable sketches."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = (
        profiles.where(F.col("record_length").isNotNull())
        .groupBy("label")
        .agg(F.percentile_approx("record_length", qs, accuracy).alias("values"))
    )
    return agg.select(
        "label",
        F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))),
    ).select("label", F.col("q").cast("double"), F.col("value").cast("int"))


def frequent_codes(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Codes holding at least ``min_share`` of all coded events. Counts come
    from a partially aggregated group-by, so each task holds at most one
    counter per code it sees (and spills beyond memory); the total is a
    scalar subquery rather than a global window."""
    coded = events.where(F.col("event_id").isNotNull()).select("event_id")
    total = coded.agg(F.count(F.lit(1))).scalar()
    counts = coded.groupBy("event_id").agg(F.count(F.lit(1)).alias("events"))
    return counts.where(F.col("events") >= F.lit(min_share) * total).select("event_id", "events")


def sample_patients(events: DataFrame, fraction: float = 0.1, seed: int = 6505) -> DataFrame:
    """Events of a reproducible patient sample: patients whose hash-derived
    uniform number is below ``fraction``. The filter is row-local."""
    return events.where(hash_uniform(F.col("patient_id"), seed=seed) < fraction)


def sampled_event_count_stats(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.avg("event_count").alias("mean"),
        F.min("event_count").alias("min"),
        F.max("event_count").alias("max"),
    )


def code_mortality_lift(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per exact code: patients carrying it, how many of them died, their
    death rate and its ratio to the death rate of all event patients. The
    overall rate is a scalar subquery over the patient labels."""
    labels = with_label(events.select("patient_id").distinct(), outcomes)
    overall = labels.agg(F.avg("label")).scalar()
    carriers = patient_code_counts(events).select("patient_id", "event_id").join(labels, "patient_id")
    per_code = carriers.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("patients"), F.sum("label").cast("bigint").alias("dead")
    )
    rate = F.col("dead") / F.col("patients")
    return per_code.select(
        "event_id", "patients", "dead", rate.alias("death_rate"),
        F.when(overall > 0, rate / overall).alias("lift"),
    )
