"""A model that scores arriving samples and learns from their labels.

Each micro-batch is scored with the current version of the model, then learned
by sharded SGD from that version's weights, which gives the next version. One
version is stored per committed micro-batch, so a replayed batch scores with
the same version again and overwrites the one it makes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators import sampling, scoring, sgd
from cohortlab.sources import landing as land
from cohortlab.sources.svmlight import parse_svm_samples
from cohortlab.sources.workspace import write_and_read
from cohortlab.streaming.jobs import _batch_committed, _batch_ledger, _commit_batch, run_available

KEY = ["feed_file", "line_no"]
SCORED_SCHEMA = "feed_file string, line_no int, label int, model_version int, probability double"


def read_learning_scores(spark: SparkSession, table_dir: str, files: DataFrame | None = None, but: int | None = None) -> DataFrame:
    """Scores of all committed micro-batches, or only those of ``files``, with
    the version that gave them. ``but`` leaves out a batch that is being written."""
    schema = T.StructType([*T.StructType.fromDDL(SCORED_SCHEMA), T.StructField("batch_id", T.LongType())])
    return land.committed_rows(spark, table_dir, "scores", schema, files, ledger="_batches", run="batch_id", but=but)


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    """Weights ``(idx, weight)`` of a stored version."""
    return spark.read.schema("idx int, weight double").parquet(f"{table_dir}/versions/version={version}")


def score_and_learn_stream(lines: DataFrame, start: DataFrame, table_dir: str, checkpoint: str, eta: float = 0.01,
                           passes: int = 3, n_features: int = sgd.DEFAULT_N_FEATURES) -> None:
    """Run the loop over a stream of delivered sample lines. ``start`` holds
    the weights ``(idx, weight)`` of version 0. Lines met before are neither
    scored nor learned again; held-out test lines are scored only."""

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _batch_committed(spark, table_dir, batch_id):
            return
        version = _batch_ledger(spark, table_dir).select("batch_id").distinct().count()
        weights = start if version == 0 else read_version(spark, table_dir, version)
        known = read_learning_scores(spark, table_dir, batch.select("feed_file").distinct(), but=batch_id)
        samples = write_and_read(
            land.without_known(parse_svm_samples(batch), known), f"{table_dir}/samples/batch_id={batch_id}", "overwrite"
        )
        model = spark.range(1).select(F.lit(0).alias("model_id"), F.lit("current").alias("ensemble"))
        scores = scoring.predict_proba(samples, model, weights.select(F.lit(0).alias("model_id"), "idx", "weight"), KEY, ["label"])
        scores.select(*KEY, "label", F.lit(version).alias("model_version"), "probability").write.mode(
            "overwrite").parquet(f"{table_dir}/scores/batch_id={batch_id}")

        current = np.zeros(n_features)
        for row in weights.where((F.col("idx") >= 0) & (F.col("idx") < n_features)).collect():
            current[row["idx"]] = row["weight"]
        learnt = sampling.split_lines(samples, "train")
        if not learnt.isEmpty():
            prepared = sgd.with_params(sgd.sample_arrays(learnt, n_features), eta, 0.0, "l2")
            weights = sgd.sharded_sgd(prepared, KEY, KEY, n_features=n_features, epochs=passes, init={(): current})
        weights.select(F.col("idx").cast("int").alias("idx"), "weight").write.mode("overwrite").parquet(
            f"{table_dir}/versions/version={version + 1}")
        _commit_batch(batch, table_dir, batch_id)

    run_available(lines, each, checkpoint)
