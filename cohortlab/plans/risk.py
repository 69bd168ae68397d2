"""Jobs that follow the predicted risk of living patients as deliveries
arrive: a nightly refresh of the scores, and a check of earlier predictions
against the deaths reported since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import evaluation, features, scoring
from cohortlab.plans.landing import INGEST_LANDING_OUTCOMES_SQL
from cohortlab.plans.models import (
    SCORE_NEW_PATIENTS_SQL,
    _STORED_VALUES_CTE,
    ensemble_members,
    last_event_dates,
    stored_models,
    stored_space_values,
    stored_space_vectors,
)
from cohortlab.sources import landing as land
from cohortlab.sources.tables import read_table
from cohortlab.sources.workspace import run_folder, write_and_read

ENSEMBLE = "bag5"


def refresh_risk(spark: SparkSession, data_dir: str, log_dir: str, outcome_dir: str) -> DataFrame:
    """Loads deliveries into the event log and the outcome table, then scores
    the living patients with delivered events before and after them. Safe to
    repeat on the same folders: lines already loaded are skipped."""
    lines = read_table(spark, data_dir, "landing_lines")
    outcomes = read_table(spark, data_dir, "mortality")
    land.extend_event_log(read_table(spark, data_dir, "patient_events"), lines, log_dir)
    land.upsert_outcome_lines(lines, outcome_dir, outcomes)

    log = land.read_event_log(spark, log_dir)
    touched = write_and_read(
        log.where("delivered").groupBy("patient_id").agg(F.count(F.lit(1)).alias("new_events"))
        .join(land.read_outcome_table(spark, outcome_dir, outcomes), "patient_id", "left_anti"),
        run_folder(spark, "touched_patients"),
    )
    # Only these patients' events are read again, for both scores.
    events = write_and_read(
        log.select("patient_id", "event_id", "event_date", "value", "delivered")
        .join(touched, "patient_id", "left_semi"),
        run_folder(spark, "touched_events"),
    )
    dictionary = read_table(spark, data_dir, "feature_dictionary")
    before = stored_space_vectors(events.where("NOT delivered"), dictionary).withColumn("refreshed", F.lit(False))
    after = stored_space_vectors(events, dictionary).withColumn("refreshed", F.lit(True))
    registry, weights = stored_models(spark, data_dir)
    scores = scoring.ensemble_scores(before.unionByName(after), ["patient_id", "refreshed"],
                                     ensemble_members(registry, ENSEMBLE), weights, carry_cols=["index_date"])
    both = scores.groupBy("patient_id").agg(
        F.max(F.when(F.col("refreshed"), F.col("index_date"))).alias("index_date"),
        F.max(F.when(~F.col("refreshed"), F.col("probability"))).alias("previous_probability"),
        F.max(F.when(F.col("refreshed"), F.col("probability"))).alias("probability"),
    )
    return touched.join(both, "patient_id").select(
        "patient_id", "new_events", "index_date", "previous_probability", "probability")


def nightly_risk_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of every living patient with newly delivered events, before and
    after them."""
    return refresh_risk(spark, data_dir, run_folder(spark, "event_log"), run_folder(spark, "outcome_table"))


def validate_predictions(spark: SparkSession, data_dir: str, out_dir: str, days: int = 30) -> DataFrame:
    """Scores patients not known dead at their last stored event and marks
    those whose delivered death followed within ``days``. Patients whose
    delivered death is not after that event are left out. Writes the
    predictions, their ROC points and their AUC under ``out_dir``."""
    events = read_table(spark, data_dir, "patient_events")
    known_dead = read_table(spark, data_dir, "mortality").select("patient_id")
    lines = land.parse_outcome_lines(land.distinct_lines(read_table(spark, data_dir, "landing_lines"), "mortality"))
    deaths = lines.where("reason IS NULL").groupBy("patient_id").agg(F.min("outcome_date").alias("death_date"))
    ahead = F.datediff("death_date", "index_date")
    index = write_and_read(
        last_event_dates(events).where("index_date IS NOT NULL")
        .join(known_dead, "patient_id", "left_anti")
        .join(deaths, "patient_id", "left")
        .where(ahead.isNull() | (ahead > 0))
        .select("patient_id", "index_date", F.coalesce(ahead <= days, F.lit(False)).cast("int").alias("died")),
        run_folder(spark, "patients_at_risk"),
    )
    vectors = stored_space_vectors(events, read_table(spark, data_dir, "feature_dictionary"), index=index)
    registry, weights = stored_models(spark, data_dir)
    scores = scoring.ensemble_scores(vectors, ["patient_id"], ensemble_members(registry, ENSEMBLE), weights,
                                     carry_cols=["index_date", "died"])
    predictions = write_and_read(scores.select("patient_id", "index_date", "probability", "died"),
                                 f"{out_dir}/predictions")
    points, auc = evaluation.roc_and_auc(predictions, label_col="died")
    points.write.parquet(f"{out_dir}/roc")
    auc.write.parquet(f"{out_dir}/auc")
    return predictions


def prospective_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted risk of every patient not yet known dead, beside whether the
    patient died within the 30 days that followed."""
    return validate_predictions(spark, data_dir, run_folder(spark, "prospective_validation"))


PROSPECTIVE_VALIDATION_SQL = f"""
WITH scored AS ({SCORE_NEW_PATIENTS_SQL}),
delivered AS ({INGEST_LANDING_OUTCOMES_SQL.replace("SELECT patient_id, outcome_date FROM mortality WHERE patient_id IS NOT NULL",
                                                   "SELECT NULL, NULL WHERE false")}),
seen AS (SELECT patient_id, max(event_date) AS index_date FROM patient_events GROUP BY patient_id)
SELECT s.patient_id, s.index_date, p.probability,
       CASE WHEN date_diff('day', s.index_date, d.outcome_date) <= 30 THEN 1 ELSE 0 END AS died
FROM seen s JOIN scored p USING (patient_id) LEFT JOIN delivered d USING (patient_id)
WHERE s.index_date IS NOT NULL
  AND s.patient_id NOT IN (SELECT patient_id FROM mortality WHERE patient_id IS NOT NULL)
  AND (d.outcome_date IS NULL OR d.outcome_date > s.index_date)
"""


def score_with_filled_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of every patient at the last event, with the mean of other patients
    for each common feature that the patient lacks: a test that nobody ordered
    says little about its result."""
    events = read_table(spark, data_dir, "patient_events")
    dictionary = read_table(spark, data_dir, "feature_dictionary")
    registry, weights = stored_models(spark, data_dir)
    out = run_folder(spark, "score_with_filled_means")
    last = write_and_read(last_event_dates(events), f"{out}/last_events")
    values = write_and_read(stored_space_values(events, last, dictionary), f"{out}/values")
    means = write_and_read(features.feature_means(values.withColumnRenamed("value", "feature_value"), dictionary), f"{out}/means")

    base_idx = 1 + max(df.agg(F.max("idx")).first()[0] or 0 for df in (dictionary, weights))
    own, weights = scoring.with_means_as_base(values, weights, means, base_idx)
    vectors = own.groupBy("patient_id").agg(
        F.collect_list(F.struct("idx", "value")).alias("own"),  # one per stored feature at most
        F.count("mean_value").alias("common"))
    base = F.array(F.struct(F.lit(base_idx).alias("idx"), F.lit(1.0).alias("value")))
    patients = last.join(vectors, "patient_id", "left").select(
        "patient_id",
        F.coalesce(F.size("own"), F.lit(0)).alias("n_features"),
        (F.lit(means.count()) - F.coalesce("common", F.lit(0))).cast("int").alias("n_filled"),
        F.when(F.col("own").isNull(), base).otherwise(F.concat("own", base)).alias("features"),
    )
    scores = scoring.ensemble_scores(patients, ["patient_id"], ensemble_members(registry, ENSEMBLE), weights,
                                     carry_cols=["n_features", "n_filled"])
    return scores.select("patient_id", "n_features", "n_filled", "probability")


#: Fills in the mean of every missing feature, one row for each.
SCORE_WITH_FILLED_MEANS_SQL = f"""
WITH {_STORED_VALUES_CTE},
means AS (SELECT idx, avg(v) AS mean FROM cnt GROUP BY idx HAVING count(*) > 10),
filled AS (
  SELECT patient_id, idx, v, 1 AS own, 0 AS fill FROM cnt
  UNION ALL
  SELECT l.patient_id, m.idx, m.mean, 0, 1 FROM last l CROSS JOIN means m
  WHERE NOT EXISTS (SELECT 1 FROM cnt c WHERE c.patient_id = l.patient_id AND c.idx = m.idx)
),
margins AS (
  SELECT l.patient_id, mem.model_id, coalesce(sum(w.weight * f.v), 0.0) AS margin
  FROM last l CROSS JOIN mem
  LEFT JOIN filled f ON f.patient_id = l.patient_id
  LEFT JOIN model_weights w ON w.model_id = mem.model_id AND w.idx = f.idx
  GROUP BY l.patient_id, mem.model_id
),
n AS (SELECT patient_id, sum(own) AS own, sum(fill) AS fill FROM filled GROUP BY patient_id)
SELECT m.patient_id, CAST(coalesce(any_value(n.own), 0) AS INTEGER) AS n_features,
       CAST(coalesce(any_value(n.fill), 0) AS INTEGER) AS n_filled, avg(1.0 / (1.0 + exp(-m.margin))) AS probability
FROM margins m LEFT JOIN n ON n.patient_id = m.patient_id GROUP BY m.patient_id
"""


def risk_explanations(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The codes that raise each living patient's risk most under the stored
    baseline model, with the risk that is left without each."""
    events = read_table(spark, data_dir, "patient_events")
    dictionary = read_table(spark, data_dir, "feature_dictionary")
    registry, weights = stored_models(spark, data_dir)
    living = last_event_dates(events).join(read_table(spark, data_dir, "mortality"), "patient_id", "left_anti")
    values = stored_space_values(events, living, dictionary)
    reasons = scoring.explain_margins(values, scoring.clean_weights(weights.join(
        ensemble_members(registry, "baseline"), "model_id", "left_semi")), top)
    codes = scoring.bounded_broadcast(dictionary.select("idx", "event_id"), scoring.MAX_BROADCAST_WEIGHTS)
    return reasons.join(codes, "idx").select(
        "patient_id", "rank", "event_id", "contribution", "probability", "probability_without")


RISK_EXPLANATIONS_SQL = f"""
WITH {_STORED_VALUES_CTE},
parts AS (
  SELECT c.patient_id, d.event_id, w.weight * c.v AS contribution
  FROM cnt c JOIN feature_dictionary d ON d.idx = c.idx JOIN model_weights w ON w.idx = c.idx
  WHERE w.model_id IN (SELECT model_id FROM model_registry WHERE ensemble = 'baseline')
    AND c.patient_id NOT IN (SELECT patient_id FROM mortality WHERE patient_id IS NOT NULL)
),
summed AS (SELECT *, sum(contribution) OVER (PARTITION BY patient_id) AS margin FROM parts),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY contribution DESC, event_id) AS rank
  FROM summed WHERE contribution > 0
)
SELECT patient_id, CAST(rank AS INTEGER) AS rank, event_id, contribution, 1.0 / (1.0 + exp(-margin)) AS probability,
       1.0 / (1.0 + exp(-(margin - contribution))) AS probability_without
FROM ranked WHERE rank <= 5
"""
