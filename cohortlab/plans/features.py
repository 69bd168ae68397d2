"""Feature jobs: windowed counts, dictionary, encoding, scaling, samples,
SVMLight lines and the split, plus the whole feature ETL job.

The windowed counts feed the dictionary, the encoding and the maxima, so the
jobs that need several of them checkpoint the counts once and reuse them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import cohorts, features
from cohortlab.operators.scoring import bounded_broadcast
from cohortlab.plans.statistics import _ALIGNED_CTE
from cohortlab.sources import landing as land
from cohortlab.sources.svmlight import write_svmlight
from cohortlab.sources.tables import read_table, write_stage
from cohortlab.sources.workspace import checkpoint_root, run_folder, write_and_read


# Most codes whose ids and maxima are sent to every task.
MAX_BROADCAST_CODES = 1_000_000


@dataclass
class FeatureStages:
    """The lazily built stages of the feature pipeline."""

    aligned: DataFrame
    windowed: DataFrame
    counts: DataFrame
    dictionary: DataFrame
    encoded: DataFrame
    maxima: DataFrame
    normalized: DataFrame
    vectors: DataFrame
    labels: DataFrame
    samples: DataFrame


def build_feature_stages(events: DataFrame, outcomes: DataFrame, days: int = 2000,
                         include_future: bool = False, reuse_counts: bool = True,
                         prediction_days: int = 30) -> FeatureStages:
    """Index dates from all events, ``prediction_days`` before a death, then window, null filter, counts (kept
    once when ``reuse_counts``), dictionary, encoding, max scaling, vectors
    and labelled samples."""
    index = cohorts.index_dates(events, outcomes, prediction_days)
    aligned = cohorts.align_events(
        *cohorts.deal_by_patient(events.select("patient_id", "event_id", "event_date", "value"), index))
    windowed = cohorts.drop_missing_values(cohorts.observation_window(aligned, days, include_future))
    counts = features.count_features(windowed)
    if reuse_counts:
        checkpoint_root(events.sparkSession)
        counts = counts.checkpoint(eager=True)
    labels = cohorts.patient_labels(events, outcomes)
    return FeatureStages(aligned, windowed, counts, labels=labels, **sample_stages(counts, labels))


def sample_stages(counts: DataFrame, labels: DataFrame, largest: DataFrame | None = None) -> dict[str, DataFrame]:
    """The stages after the counts, from the dictionary to the samples.

    ``largest`` may hold the largest count of each code, as ``counts`` rows of
    any patient. Dictionary and maxima then come from it, and as both are as
    small as it is, the counts are joined where they are."""
    dictionary = features.feature_dictionary(counts if largest is None else largest)
    if largest is None:
        encoded = features.encode_features(counts, dictionary)
        maxima = features.feature_maxima(encoded)
        normalized = features.normalize_features(encoded, maxima)
    else:
        book = bounded_broadcast(dictionary, MAX_BROADCAST_CODES)
        encoded = features.encode_features(counts, book)
        maxima = features.feature_maxima(features.encode_features(largest, book))
        normalized = features.normalize_features(encoded, bounded_broadcast(maxima, MAX_BROADCAST_CODES))
    vectors = features.assemble_vectors(normalized)
    return {"dictionary": dictionary, "encoded": encoded, "maxima": maxima, "normalized": normalized,
            "vectors": vectors, "samples": features.build_samples(vectors, labels)}


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "patient_events"), read_table(spark, data_dir, "mortality")


_COUNTS_CTE = f"""{_ALIGNED_CTE},
counts AS (
  SELECT patient_id, event_id, count(*) AS feature_value FROM aligned
  WHERE time_difference BETWEEN 0 AND 2000 AND value IS NOT NULL AND event_id IS NOT NULL
  GROUP BY patient_id, event_id
),
dict AS (
  SELECT CAST(row_number() OVER (ORDER BY event_id) - 1 AS INTEGER) AS idx, event_id
  FROM (SELECT DISTINCT event_id FROM counts)
),
enc AS (
  SELECT c.patient_id, d.idx, c.feature_value FROM counts c JOIN dict d ON c.event_id = d.event_id
),
maxima AS (SELECT idx, max(feature_value) AS max_value FROM enc GROUP BY idx),
norm AS (
  SELECT e.patient_id, e.idx, CAST(e.feature_value AS DOUBLE) / m.max_value AS feature_value
  FROM enc e JOIN maxima m ON e.idx = m.idx
),
vec AS (
  SELECT patient_id, list({{'idx': idx, 'value': feature_value}} ORDER BY idx) AS features
  FROM norm GROUP BY patient_id
),
labels AS (
  SELECT DISTINCT patient_id, 1 AS label FROM mortality WHERE patient_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT e.patient_id, 0 AS label FROM patient_events e
  WHERE NOT EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)
),
samples AS (
  SELECT v.patient_id, CAST(l.label AS INTEGER) AS label, v.features
  FROM vec v JOIN labels l ON v.patient_id = l.patient_id
)"""

COUNT_FEATURES_SQL = f"WITH {_COUNTS_CTE} SELECT patient_id, event_id, feature_value FROM counts"
FEATURE_DICTIONARY_FIT_SQL = f"WITH {_COUNTS_CTE} SELECT idx, event_id FROM dict"
ENCODE_FEATURES_SQL = f"WITH {_COUNTS_CTE} SELECT patient_id, idx, feature_value FROM enc"
FEATURE_MAXIMA_SQL = f"WITH {_COUNTS_CTE} SELECT idx, max_value FROM maxima"
NORMALIZE_FEATURES_SQL = f"WITH {_COUNTS_CTE} SELECT patient_id, idx, feature_value FROM norm"
ASSEMBLE_VECTORS_SQL = (
    f"WITH {_COUNTS_CTE} SELECT patient_id, CAST(len(features) AS INTEGER) AS n, features FROM vec"
)
BUILD_SAMPLES_SQL = f"WITH {_COUNTS_CTE} SELECT patient_id, label, features FROM samples"
SVMLIGHT_LINES_SQL = f"""
WITH {_COUNTS_CTE}
SELECT patient_id,
       CAST(label AS VARCHAR) || ' ' ||
       array_to_string(list_transform(features, lambda f: printf('%d:%.6f', f.idx, f.value)), ' ') AS line
FROM samples
"""
TRAIN_TEST_SPLIT_SQL = f"""
WITH {_COUNTS_CTE},
u AS (
  SELECT patient_id, label,
         CAST(('0x' || substr(md5('6505:' || CAST(patient_id AS VARCHAR)), 1, 8)) AS BIGINT)
           / 4294967296.0 AS u
  FROM samples
)
SELECT patient_id, label, u, CASE WHEN u <= 0.2 THEN 'test' ELSE 'train' END AS split FROM u
"""
MORTALITY_FEATURE_ETL_SQL = f"""
WITH {_COUNTS_CTE},
u AS (
  SELECT patient_id, label,
         CAST(label AS VARCHAR) || ' ' ||
         array_to_string(list_transform(features, lambda f: printf('%d:%.6f', f.idx, f.value)), ' ') AS line,
         CAST(('0x' || substr(md5('6505:' || CAST(patient_id AS VARCHAR)), 1, 8)) AS BIGINT)
           / 4294967296.0 AS u
  FROM samples
)
SELECT patient_id, label, line, CASE WHEN u <= 0.2 THEN 'test' ELSE 'train' END AS split FROM u
"""
FEATURE_MEANS_SQL = f"""
WITH {_COUNTS_CTE}
SELECT n.idx, d.event_id, count(*) AS patients, avg(n.feature_value) AS mean_value
FROM norm n JOIN dict d ON d.idx = n.idx GROUP BY n.idx, d.event_id HAVING count(*) > 10
"""
PATIENTS_WITHOUT_SAMPLES_SQL = f"""
WITH {_COUNTS_CTE}
SELECT l.patient_id, l.label,
       CASE WHEN NOT EXISTS (SELECT 1 FROM patient_events e WHERE e.patient_id = l.patient_id) THEN 'no_events'
            WHEN NOT EXISTS (SELECT 1 FROM aligned a WHERE a.patient_id = l.patient_id
                             AND a.time_difference BETWEEN 0 AND 2000) THEN 'outside_window'
            ELSE 'no_value' END AS reason
FROM labels l WHERE NOT EXISTS (SELECT 1 FROM samples s WHERE s.patient_id = l.patient_id)
"""
UNENCODED_CODES_SQL = f"""
WITH {_COUNTS_CTE}
SELECT c.event_id, count(*) AS patients, sum(c.feature_value) AS events
FROM counts c WHERE NOT EXISTS (SELECT 1 FROM feature_dictionary d WHERE d.event_id = c.event_id)
GROUP BY c.event_id
"""


def count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    events, outcomes = _inputs(spark, data_dir)
    return features.count_features(cohorts.windowed_events(events, outcomes))


def feature_dictionary_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feature_stages(*_inputs(spark, data_dir)).dictionary


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feature_stages(*_inputs(spark, data_dir)).encoded


def feature_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feature_stages(*_inputs(spark, data_dir)).maxima


def normalize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feature_stages(*_inputs(spark, data_dir)).normalized


def assemble_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feature_stages(*_inputs(spark, data_dir)).vectors


def build_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feature_stages(*_inputs(spark, data_dir)).samples


def svmlight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """SVMLight line per sample, also written as text ordered by patient."""
    lines = features.svmlight_lines(build_feature_stages(*_inputs(spark, data_dir)).samples)
    out = run_folder(spark, "svmlight_lines")
    write_svmlight(lines, f"{out}/samples", order_by="patient_id")
    return lines


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split assignment per sample; the two halves are also written as
    separate SVMLight folders."""
    samples = build_feature_stages(*_inputs(spark, data_dir)).samples
    split = features.train_test_split(samples).select(
        "patient_id", "label", "u", "split", features.svmlight_line().alias("line")
    )
    out = run_folder(spark, "train_test_split")
    stored = write_and_read(split, f"{out}/split")
    for part in ("train", "test"):
        write_svmlight(stored.where(F.col("split") == part), f"{out}/{part}", order_by="patient_id")
    return stored.select("patient_id", "label", "u", "split")


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and patient count of every feature common enough to stand in for a missing one."""
    stages = build_feature_stages(*_inputs(spark, data_dir))
    return features.feature_means(stages.normalized, stages.dictionary)


def patients_without_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    events, outcomes = _inputs(spark, data_dir)
    stages = build_feature_stages(events, outcomes)
    return features.patients_without_samples(events, outcomes, stages.aligned, stages.samples)


def unencoded_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    events, outcomes = _inputs(spark, data_dir)
    counts = features.count_features(cohorts.windowed_events(events, outcomes))
    return features.unencoded_codes(counts, read_table(spark, data_dir, "feature_dictionary"))


def _stage(df: DataFrame, path: str) -> DataFrame:
    """Write a stage as Parquet and continue from the written table, so no
    later stage recomputes it."""
    return write_and_read(df, path)


def run_feature_etl(events: DataFrame, outcomes: DataFrame, out: str, days: int = 2000,
                    include_future: bool = False, test_fraction: float = 0.2) -> DataFrame:
    """The whole feature job, writing every stage under ``out`` as a table:
    aligned events, window- and null-filtered events, code counts, the
    dictionary (also as space-separated ``idx code`` text), encoded and
    scaled features, and all, training and testing samples as SVMLight text.
    Each stage is computed once and read back by the next. Returns
    ``(patient_id, label, line, split, features)``."""
    index = _stage(cohorts.index_dates(events, outcomes), f"{out}/index_dates")
    aligned = _stage(
        cohorts.align_events(events.select("patient_id", "event_id", "event_date", "value"), index).select(
            "patient_id", "event_id", "value", "label", "time_difference"),
        f"{out}/aligned",
    )
    windowed = _stage(cohorts.drop_missing_values(cohorts.observation_window(aligned, days, include_future)),
                      f"{out}/filtered")
    counts = _stage(features.count_features(windowed), f"{out}/features_aggregate")
    dictionary = _stage(features.feature_dictionary(counts), f"{out}/dictionary")
    write_stage(dictionary.select("idx", "event_id"), f"{out}/features", sep=" ")
    encoded = _stage(features.encode_features(counts, dictionary), f"{out}/features_map")
    maxima = _stage(features.feature_maxima(encoded), f"{out}/maxima")
    normalized = _stage(features.normalize_features(encoded, maxima), f"{out}/features_normalized")
    samples = features.build_samples(features.assemble_vectors(normalized), index.select("patient_id", "label"))
    split = features.train_test_split(samples, test_fraction=test_fraction).select(
        "patient_id", "label", features.svmlight_line().alias("line"), "split", "features"
    )
    stored = _stage(split, f"{out}/samples_table")
    write_svmlight(stored, f"{out}/samples", order_by="patient_id")
    # One sorted pass writes both halves: split=train and split=test folders.
    stored.orderBy("split", "patient_id").select("split", "line").write.mode("overwrite").partitionBy(
        "split").text(f"{out}/by_split")
    return stored


def mortality_feature_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    events, outcomes = _inputs(spark, data_dir)
    out = run_folder(spark, "mortality_feature_etl")
    return run_feature_etl(events, outcomes, out).select("patient_id", "label", "line", "split")


def refresh_training_set(events: DataFrame, outcomes: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Loads delivered lines into the event log and the outcomes under ``out``,
    builds all samples anew under ``out/etl`` and says what became of each
    patient's sample. Safe to repeat for the event log and the outcomes: lines
    loaded before are skipped. The samples go to a fresh folder each time."""
    spark = events.sparkSession
    land.extend_event_log(events, lines, f"{out}/event_log")
    land.upsert_outcome_lines(lines, f"{out}/outcomes", outcomes)
    etl = f"{out}/etl/{uuid.uuid4().hex}"
    samples = run_feature_etl(land.read_event_log(spark, f"{out}/event_log"),
                              land.read_outcome_table(spark, f"{out}/outcomes", outcomes), etl)

    def content(counts: DataFrame, name: str) -> DataFrame:
        rows = F.sort_array(F.collect_list(F.struct("event_id", "feature_value")))  # one per code at most
        return counts.groupBy("patient_id").agg(rows.alias(name))

    old = cohorts.with_label(content(features.count_features(cohorts.windowed_events(events, outcomes)), "old"), outcomes)
    new = content(spark.read.parquet(f"{etl}/features_aggregate"), "new")
    both = old.withColumnRenamed("label", "old_label").join(new, "patient_id", "full").join(
        samples.select("patient_id", "label", "features", "split"), "patient_id", "left")
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(F.col("old_label") != F.col("label"), "relabelled").when(F.col("old") != F.col("new"), "changed").otherwise("same")
    )
    return both.select("patient_id", change.alias("change"), "label", "features", "split")


def training_set_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings the training set up to date with the delivered events and deaths,
    and shows whose samples appeared, changed or vanished."""
    return refresh_training_set(*_inputs(spark, data_dir), read_table(spark, data_dir, "landing_lines"),
                                run_folder(spark, "training_set_refresh"))


WINDOWED_LAB_SUMMARY_SQL = f"""
WITH {_COUNTS_CTE}
SELECT patient_id, event_id, count(*) AS n, avg(value) AS mean, min(value) AS min, max(value) AS max
FROM aligned
WHERE time_difference BETWEEN 0 AND 2000 AND value IS NOT NULL AND starts_with(event_id, 'LAB')
GROUP BY patient_id, event_id
"""


def windowed_lab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab results inside each patient's 2000-day observation window,
    summarised per lab code (count, mean, min, max) rather than only
    counted."""
    events, outcomes = _inputs(spark, data_dir)
    return features.lab_value_summary(cohorts.windowed_events(events, outcomes))


COHORT_FEATURE_BALANCE_SQL = f"""
WITH {_COUNTS_CTE},
tr AS (
  SELECT patient_id, label FROM samples
  WHERE CAST(('0x' || substr(md5('6505:' || CAST(patient_id AS VARCHAR)), 1, 8)) AS BIGINT)
        / 4294967296.0 > 0.2
),
j AS (SELECT n.idx, tr.label, n.feature_value FROM norm n JOIN tr ON tr.patient_id = n.patient_id),
a AS (
  SELECT idx,
         count(*) FILTER (WHERE label = 1) AS dc, count(*) FILTER (WHERE label = 0) AS ac,
         avg(feature_value) FILTER (WHERE label = 1) AS dm, avg(feature_value) FILTER (WHERE label = 0) AS am
  FROM j GROUP BY idx
)
SELECT dict.idx, dict.event_id, coalesce(a.dc, 0) AS dead_carriers, coalesce(a.ac, 0) AS alive_carriers,
       a.dm AS dead_mean, a.am AS alive_mean
FROM dict LEFT JOIN a ON a.idx = dict.idx
"""


def cohort_feature_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fitted feature: how many dead and how many alive training
    patients carry it, and its mean scaled value in each cohort. Test
    patients are left out, so the table can guide modelling without seeing
    held-out outcomes."""
    stages = build_feature_stages(*_inputs(spark, data_dir))
    # Samples hold label and scaled values side by side, so no large tables are joined again.
    train = features.train_test_split(stages.samples).where(F.col("split") == "train")
    carried = train.select("label", F.explode("features").alias("f")).select(
        "label", "f.idx", F.col("f.value").alias("feature_value"))
    dead, alive = F.col("label") == 1, F.col("label") == 0
    per_idx = carried.groupBy("idx").agg(
        F.count(F.when(dead, 1)).alias("dead_carriers"),
        F.count(F.when(alive, 1)).alias("alive_carriers"),
        F.avg(F.when(dead, F.col("feature_value"))).alias("dead_mean"),
        F.avg(F.when(alive, F.col("feature_value"))).alias("alive_mean"),
    )
    return stages.dictionary.join(per_idx, "idx", "left").select(
        "idx", "event_id",
        F.coalesce(F.col("dead_carriers"), F.lit(0)).cast("bigint").alias("dead_carriers"),
        F.coalesce(F.col("alive_carriers"), F.lit(0)).cast("bigint").alias("alive_carriers"),
        "dead_mean", "alive_mean",
    )
