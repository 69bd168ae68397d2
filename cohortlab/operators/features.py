"""Feature construction: windowed code counts, dictionary, encoding, max
scaling, sparse vectors, labelled samples and the train/test split.

Feature tables are long-form ``(patient_id, idx, feature_value)``; a sample
is ``(patient_id, label, features array<struct<idx:int, value:double>>)``.
The dictionary and the maxima are small (one row per code) but are joined
without a forced broadcast, so adaptive execution decides from real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import DEFAULT_SEED, hash_uniform
from cohortlab.operators.cohorts import patient_labels
from cohortlab.operators.ordering import dense_ids

FEATURE_TYPE = "array<struct<idx:int,value:double>>"


def count_features(windowed: DataFrame) -> DataFrame:
    """Rows per (patient, exact code) among windowed events; null codes drop
    out and labs are counted, not averaged."""
    return (
        windowed.where(F.col("event_id").isNotNull())
        .groupBy("patient_id", "event_id")
        .agg(F.count(F.lit(1)).alias("feature_value"))
    )


def count_in_windows(events: DataFrame, windows: dict[str, F.Column]) -> DataFrame:
    """``count_features`` for several windows in one pass over the events: a
    column per window, named by its key, with the occurrences for which its
    condition holds (0 if none)."""
    return (
        events.where(F.col("event_id").isNotNull())
        .groupBy("patient_id", "event_id")
        .agg(*[F.count(F.when(inside, 1)).alias(name) for name, inside in windows.items()])
    )


def distinct_codes(counts: DataFrame) -> DataFrame:
    """The set of codes in use."""
    return counts.select("event_id").where(F.col("event_id").isNotNull()).distinct()


def feature_dictionary(counts: DataFrame) -> DataFrame:
    """Dense zero-based id per code, ascending in binary string order, so
    ``DIAG10`` precedes ``DIAG9`` and upper case precedes lower case."""
    return dense_ids(distinct_codes(counts), "event_id", "idx")


def encode_features(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace codes with dictionary ids; codes outside the dictionary drop
    out."""
    return counts.join(dictionary.select("idx", "event_id"), "event_id", "inner").select(
        "patient_id", "idx", "feature_value"
    )


def feature_maxima(features: DataFrame) -> DataFrame:
    """Largest count of each feature over all patients."""
    return features.groupBy("idx").agg(F.max("feature_value").cast("bigint").alias("max_value"))


def normalize_features(features: DataFrame, maxima: DataFrame) -> DataFrame:
    """``count / max`` as a double: scaling with the minimum fixed at zero, so
    values lie in (0, 1] when the maxima were fitted on the same counts."""
    return features.join(maxima, "idx", "inner").select(
        "patient_id",
        "idx",
        (F.col("feature_value").cast("double") / F.col("max_value").cast("double")).alias("feature_value"),
    )


def assemble_vectors(features: DataFrame) -> DataFrame:
    """One sparse vector per patient, ordered by feature id. A patient's list
    is bounded by the dictionary size, however many events it has."""
    return (
        features.groupBy("patient_id")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(F.col("idx").cast("int").alias("idx"),
                             F.col("feature_value").cast("double").alias("value"))
                )
            ).alias("features")
        )
        .select("patient_id", F.size("features").cast("int").alias("n"), "features")
    )


def build_samples(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """One labelled vector per patient that has one; labels must already be
    one per patient (see ``patient_labels``)."""
    return vectors.join(labels, "patient_id", "inner").select(
        "patient_id", F.col("label").cast("int").alias("label"), "features"
    )


def svmlight_line(label: str = "label", features: str = "features") -> F.Column:
    """``label idx:value ...`` with six decimals (Java ``%f`` rounding) and
    no trailing space."""
    pairs = F.transform(F.col(features), lambda f: F.format_string("%d:%.6f", f["idx"], f["value"]))
    return F.concat_ws(" ", F.col(label).cast("string"), F.array_join(pairs, " "))


def svmlight_lines(samples: DataFrame) -> DataFrame:
    return samples.select("patient_id", svmlight_line().alias("line"))


def train_test_split(samples: DataFrame, test_fraction: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``u`` (hash-derived uniform of the patient id) and ``split``:
    'test' when ``u <= test_fraction``, else 'train'. Unstratified, and
    independent of partitioning, order and other patients."""
    u = hash_uniform(F.col("patient_id"), seed=seed)
    return samples.withColumn("u", u).withColumn(
        "split", F.when(F.col("u") <= test_fraction, F.lit("test")).otherwise(F.lit("train"))
    )


def feature_means(normalized: DataFrame, dictionary: DataFrame, min_patients: int = 10) -> DataFrame:
    """Mean scaled value and patient count of every feature that more than
    ``min_patients`` patients carry, to stand in for it where a patient lacks
    it. One row per feature; patients without it do not enter its mean."""
    means = normalized.groupBy("idx").agg(
        F.count(F.lit(1)).alias("patients"), F.avg("feature_value").alias("mean_value")
    ).where(F.col("patients") > min_patients)
    return means.join(dictionary, "idx").select(F.col("idx").cast("int").alias("idx"), "event_id", "patients", "mean_value")


def patients_without_samples(events: DataFrame, outcomes: DataFrame, aligned: DataFrame,
                             samples: DataFrame, days: int = 2000) -> DataFrame:
    """Patients with no sample and why: 'no_events', 'outside_window' (no
    event with ``0 <= time_difference <= days``) or 'no_value' (every
    in-window event lacks a value or a code)."""
    in_window = (
        aligned.groupBy("patient_id")
        .agg(F.max(F.coalesce(F.col("time_difference").between(0, days).cast("int"), F.lit(0))).alias("_in_window"))
    )
    missing = patient_labels(events, outcomes).join(samples.select("patient_id"), "patient_id", "left_anti")
    return missing.join(in_window, "patient_id", "left").select(
        "patient_id",
        "label",
        F.when(F.col("_in_window").isNull(), F.lit("no_events"))
        .when(F.col("_in_window") == 0, F.lit("outside_window"))
        .otherwise(F.lit("no_value"))
        .alias("reason"),
    )


def unencoded_codes(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Windowed codes with no exactly equal dictionary entry, with the
    patients carrying them and their total count."""
    return (
        counts.join(dictionary.select("event_id"), "event_id", "left_anti")
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("patients"), F.sum("feature_value").cast("bigint").alias("events"))
    )


def lab_value_summary(windowed: DataFrame, category: str = "LAB") -> DataFrame:
    """Per patient and lab code inside the observation window: how many
    values, and their mean, minimum and maximum (windowed rows already have
    non-null values)."""
    labs = windowed.where(F.col("event_id").startswith(category))
    return labs.groupBy("patient_id", "event_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
