"""Model tables: a registry (one row per model, with its parameters and the
rows it saw) and weights (one row per non-zero weight). A model without
weights keeps its registry row, so an empty bag still scores 0.5."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.sources.tables import REGISTRY_SCHEMA, WEIGHTS_SCHEMA


def save_models(registry: DataFrame, weights: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``registry`` and ``weights`` as Parquet tables under ``path``;
    existing tables there are kept unless another ``mode`` is asked for."""
    registry.write.mode(mode).parquet(f"{path}/registry")
    weights.write.mode(mode).parquet(f"{path}/weights")


def load_models(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read back ``(registry, weights)`` written by ``save_models``."""
    registry = spark.read.parquet(f"{path}/registry")
    weights = spark.read.parquet(f"{path}/weights")
    return registry, weights


REGISTRY_COLUMNS = [f.name for f in REGISTRY_SCHEMA.fields]
WEIGHT_COLUMNS = [f.name for f in WEIGHTS_SCHEMA.fields]
