"""Streaming jobs over the stored delivery tables.

Each job streams a stored table through a file source with a checkpoint,
processes everything available and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.plans.models import ensemble_members, stored_models
from cohortlab.sources.landing import read_event_table
from cohortlab.sources.tables import LANDING_SCHEMA, SVM_LINES_SCHEMA, read_table, table_path
from cohortlab.sources.workspace import run_folder
from cohortlab.streaming import alerts, jobs, learning


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = LANDING_SCHEMA if name == "landing_lines" else SVM_LINES_SCHEMA
    return jobs.stream_source(spark, table_path(data_dir, name), schema)


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_ingest_events")
    jobs.ingest_events_stream(_lines(spark, data_dir, "landing_lines"), f"{out}/table", f"{out}/checkpoint")
    return read_event_table(spark, f"{out}/table")


def stream_patient_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_patient_activity")
    jobs.patient_activity_stream(_lines(spark, data_dir, "landing_lines"), f"{out}/table", f"{out}/checkpoint")
    return jobs.read_activity(spark, f"{out}/table")


def stream_score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_score_samples")
    registry = read_table(spark, data_dir, "model_registry")
    weights = read_table(spark, data_dir, "model_weights")
    members = registry.where(registry.ensemble == "bag5")
    jobs.score_samples_stream(_lines(spark, data_dir, "svm_samples"), members, weights, f"{out}/table",
                              f"{out}/checkpoint")
    return jobs.read_scores(spark, f"{out}/table")


def stream_score_and_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores arriving samples, starting from the stored baseline model, and
    improves it from their labels after each micro-batch."""
    out = run_folder(spark, "stream_score_and_learn")
    baseline = read_table(spark, data_dir, "model_registry").where("ensemble = 'baseline'").select("model_id")
    start = read_table(spark, data_dir, "model_weights").join(baseline, "model_id", "left_semi").select("idx", "weight")
    learning.score_and_learn_stream(_lines(spark, data_dir, "svm_samples"), start, f"{out}/model", f"{out}/checkpoint")
    return learning.read_learning_scores(spark, f"{out}/model").drop("batch_id")


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose risk under the stored ensemble becomes severe with a
    delivered file, each with the risk before and after it."""
    out = run_folder(spark, "stream_risk_alerts")
    registry, weights = stored_models(spark, data_dir)
    gains = alerts.event_gains(read_table(spark, data_dir, "feature_dictionary"), ensemble_members(registry, "bag5"), weights)
    alerts.risk_alerts_stream(
        _lines(spark, data_dir, "landing_lines"), read_table(spark, data_dir, "patient_events"),
        read_table(spark, data_dir, "mortality"), gains, f"{out}/records", f"{out}/checkpoint")
    return alerts.read_alerts(spark, f"{out}/records")
