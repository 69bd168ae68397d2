"""Reproducible draws: train/test assignment of delivered samples and
bagging for ensembles. Every draw is a hash of the row's key, so it never
depends on row order, partitioning or retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import DEFAULT_SEED, hash_uniform


def with_line_draw(lines: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``u`` = hash-derived uniform of ``(feed_file, line_no)``."""
    return lines.withColumn("u", hash_uniform(F.col("feed_file"), F.col("line_no"), seed=seed))


def split_lines(lines: DataFrame, part: str, test_fraction: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Delivered samples of one part: 'test' when ``u <= test_fraction``,
    'train' otherwise."""
    u = hash_uniform(F.col("feed_file"), F.col("line_no"), seed=seed)
    if part == "test":
        return lines.where(u <= test_fraction)
    if part == "train":
        return lines.where(u > test_fraction)
    raise ValueError(f"unknown part {part!r}")


def bag_samples(samples: DataFrame, n_models: int, ratio: float, key_cols=("feed_file", "line_no"),
                seed: int = DEFAULT_SEED) -> DataFrame:
    """Send each sample to each of ``n_models`` bags independently with
    probability ``ratio`` (without replacement): one row per (model_id,
    sample) in a bag. The draw for bag ``m`` hashes the key with ``m``."""
    keys = [F.col(k) for k in key_cols]
    spread = samples.withColumn("model_id", F.explode(F.sequence(F.lit(0), F.lit(n_models - 1))))
    return spread.where(hash_uniform(*keys, F.col("model_id"), seed=seed) < ratio).withColumn(
        "model_id", F.col("model_id").cast("int")
    )
