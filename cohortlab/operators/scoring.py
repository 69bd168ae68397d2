"""Scoring samples with stored linear models (no intercept).

A model is a set of ``(model_id, idx, weight)`` rows; a missing pair means
weight 0, and so does an id beyond the stored ones. Every (sample, model)
gets a margin, so an empty vector or a model without weights scores 0.5.

Two plans compute the sparse dot products:

* ``dense`` (the default when the models fit): the registry and weights are
  checked to be small (models x features cells under a fixed cap), turned
  into one dense matrix and broadcast; each Arrow batch of samples is scored
  by vectorised NumPy in a narrow ``mapInPandas``. Nothing is exploded or
  shuffled, and ensemble means are taken in the same pass.
* ``join``: each sample's pairs are exploded, joined with the (size-checked,
  broadcast) weights and summed per (sample, model), for model sets too
  large to hold in every task.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import sigmoid

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest weight table broadcast to every task (rows of model, id, weight).
MAX_BROADCAST_WEIGHTS = 5_000_000
# Most models that the dense plan takes; more are scored by the join plan.
MAX_MODELS = 10_000
# Largest dense model matrix (models x features) held by every task.
MAX_DENSE_CELLS = 20_000_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows; otherwise leave
    the join strategy to the planner."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def clean_weights(weights: DataFrame) -> DataFrame:
    """One weight per (model, id)."""
    return weights.select("model_id", "idx", "weight").dropDuplicates(["model_id", "idx"])


def sample_margins(samples: DataFrame, key_cols: list[str], models: DataFrame, weights: DataFrame,
                   carry_cols: list[str] | None = None, method: str = "auto") -> DataFrame:
    """``margin`` and ``probability`` for every (sample, model). ``samples``
    holds ``key_cols``, optional ``carry_cols`` (e.g. the label) and
    ``features array<struct<idx, value>>``; each pair counts as written."""
    carry = list(carry_cols or [])
    if method in ("auto", "dense"):
        dense = dense_models(models, weights)
        if dense is not None:
            return score_dense(samples, key_cols, carry, dense, per="model")
        if method == "dense":
            raise ValueError("models too large for dense scoring")
    return join_margins(samples, key_cols, models, weights, carry)


def join_margins(samples: DataFrame, key_cols: list[str], models: DataFrame, weights: DataFrame,
                 carry: list[str]) -> DataFrame:
    """Join-based plan: explode pairs, join the weights, sum per model."""
    ids = models.agg(F.collect_set("model_id")).scalar()
    w = bounded_broadcast(clean_weights(weights), MAX_BROADCAST_WEIGHTS)
    spread = samples.withColumn("_models", ids).select(
        *key_cols, *carry, F.explode(F.col("_models").cast("array<int>")).alias("model_id"), "features"
    )
    pairs = spread.select(
        *key_cols, *carry, "model_id", F.explode_outer("features").alias("f")
    ).select(*key_cols, *carry, "model_id", F.col("f.idx").alias("idx"), F.col("f.value").alias("value"))
    joined = pairs.join(w, ["model_id", "idx"], "left")
    margins = joined.groupBy(*key_cols, *carry, "model_id").agg(
        F.coalesce(F.sum(F.col("weight") * F.col("value")), F.lit(0.0)).alias("margin")
    )
    return margins.withColumn("probability", sigmoid(F.col("margin")))


def predict_label(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """1 only when the probability is strictly above ``threshold``."""
    return scores.withColumn("predicted", F.when(F.col("probability") > threshold, 1).otherwise(0).cast("int"))


class DenseModels:
    """Model ids, their ensembles and a dense ``models x features`` matrix."""

    def __init__(self, ids: list[int], ensembles: list[str], matrix: np.ndarray):
        self.ids = ids
        self.ensembles = ensembles
        self.matrix = matrix


def dense_models(registry: DataFrame, weights: DataFrame) -> DenseModels | None:
    """Collect the registry and weights into a dense matrix when their size
    is within the fixed caps; None otherwise."""
    reg = registry.select("model_id", *(["ensemble"] if "ensemble" in registry.columns else [])).distinct()
    reg_rows = reg.limit(MAX_MODELS + 1).collect()
    if len(reg_rows) > MAX_MODELS:
        return None
    ids = sorted({r["model_id"] for r in reg_rows})
    ensemble_of = {r["model_id"]: r.asDict().get("ensemble") or "" for r in reg_rows}
    w = clean_weights(weights).join(F.broadcast(reg.select("model_id")), "model_id", "left_semi")
    top = w.agg(F.max("idx"), F.count(F.lit(1))).first()
    n_features = max(int(top[0] or 0) + 1, 1)
    if len(ids) * n_features > MAX_DENSE_CELLS or (top[1] or 0) > MAX_DENSE_CELLS:
        return None
    matrix = np.zeros((len(ids), n_features))
    pos = {m: i for i, m in enumerate(ids)}
    table = w.where(F.col("idx") >= 0).toArrow()
    if table.num_rows:
        rows = np.array([pos[m] for m in table.column("model_id").to_pylist()], dtype=np.int64)
        cols = table.column("idx").to_numpy(zero_copy_only=False).astype(np.int64)
        matrix[rows, cols] = table.column("weight").to_numpy(zero_copy_only=False)
    return DenseModels(ids, [ensemble_of[m] for m in ids], matrix)


def _margins(matrix: np.ndarray, idx_lists, val_lists) -> np.ndarray:
    """Margins of every model for a batch of sparse rows: ``models x rows``."""
    n_rows = len(idx_lists)
    lengths = np.fromiter((len(a) for a in idx_lists), dtype=np.int64, count=n_rows)
    out = np.zeros((matrix.shape[0], n_rows))
    if lengths.sum() == 0:
        return out
    idx = np.concatenate([np.asarray(a, dtype=np.int64) for a in idx_lists])
    val = np.concatenate([np.asarray(a, dtype=np.float64) for a in val_lists])
    inside = (idx >= 0) & (idx < matrix.shape[1])
    val = np.where(inside, val, 0.0)
    idx = np.where(inside, idx, 0)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    nonempty = lengths > 0
    for m in range(matrix.shape[0]):
        out[m, nonempty] = np.add.reduceat(matrix[m, idx] * val, starts[nonempty])
    return out


def _sigmoid(m: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-m))


def score_dense(samples: DataFrame, key_cols: list[str], carry: list[str], models: DenseModels,
                per: str = "model") -> DataFrame:
    """Vectorised scoring of every sample by every model (``per="model"``:
    margin and probability per model) or by every ensemble
    (``per="ensemble"``: mean member probability and member count)."""
    spark = samples.sparkSession
    shared = spark.sparkContext.broadcast((models.ids, models.ensembles, models.matrix))
    arrays = samples.select(
        *key_cols, *carry,
        F.transform("features", lambda f: f["idx"]).cast("array<int>").alias("_idx"),
        F.transform("features", lambda f: f["value"]).cast("array<double>").alias("_val"),
    )
    fields = [arrays.schema[c] for c in [*key_cols, *carry]]
    if per == "model":
        schema = T.StructType(fields + [T.StructField("model_id", T.IntegerType()),
                                        T.StructField("margin", T.DoubleType()),
                                        T.StructField("probability", T.DoubleType())])
    else:
        schema = T.StructType(fields + [T.StructField("ensemble", T.StringType()),
                                        T.StructField("probability", T.DoubleType()),
                                        T.StructField("members", T.LongType())])
    names = [f.name for f in fields]

    def run(batches):
        ids, ensembles, matrix = shared.value
        groups = sorted(set(ensembles))
        members = {g: np.array([i for i, e in enumerate(ensembles) if e == g]) for g in groups}
        for pdf in batches:
            margins = _margins(matrix, list(pdf["_idx"]), list(pdf["_val"]))
            probs = _sigmoid(margins)
            n = len(pdf)
            if per == "model":
                k = len(ids)
                out = pd.DataFrame({c: np.tile(pdf[c].to_numpy(), k) for c in names})
                out["model_id"] = np.repeat(np.asarray(ids, dtype=np.int32), n)
                out["margin"] = margins.reshape(-1)
                out["probability"] = probs.reshape(-1)
            else:
                k = len(groups)
                out = pd.DataFrame({c: np.tile(pdf[c].to_numpy(), k) for c in names})
                out["ensemble"] = np.repeat(np.asarray(groups, dtype=object), n)
                out["probability"] = np.concatenate([probs[members[g]].mean(axis=0) for g in groups]) if k else []
                out["members"] = np.repeat(np.asarray([len(members[g]) for g in groups], dtype=np.int64), n)
            yield out

    return arrays.mapInPandas(run, schema)


def with_means_as_base(values: DataFrame, weights: DataFrame, means: DataFrame, base_idx: int
                       ) -> tuple[DataFrame, DataFrame]:
    """Lets models score patients as if every missing feature of ``means`` had
    its mean, without a row for each of them.

    The margin of a patient with nothing but means becomes the weight of a
    further feature ``base_idx``, which every patient must have with value 1.
    A patient's own ``values (..., idx, value)`` then only count for their
    distance from the mean. Returns these values and the weights; ``means``
    holds ``idx, mean_value``, one row per feature."""
    means = bounded_broadcast(means.select("idx", "mean_value"), MAX_BROADCAST_WEIGHTS)
    weights = clean_weights(weights)
    base = weights.join(means, "idx").groupBy("model_id").agg(F.sum(F.col("weight") * F.col("mean_value")).alias("weight"))
    own = values.join(means, "idx", "left").withColumn("value", F.col("value") - F.coalesce("mean_value", F.lit(0.0)))
    return own, weights.unionByName(base.withColumn("idx", F.lit(base_idx)))


def ensemble_scores(samples: DataFrame, key_cols: list[str], registry: DataFrame, weights: DataFrame,
                    carry_cols: list[str] | None = None, method: str = "auto") -> DataFrame:
    """Mean member probability per (sample, ensemble) in one pass when the
    models fit the dense plan; otherwise member scores and a group-by."""
    carry = list(carry_cols or [])
    if method in ("auto", "dense"):
        dense = dense_models(registry, weights)
        if dense is not None:
            return score_dense(samples, key_cols, carry, dense, per="ensemble")
    member = join_margins(samples, key_cols, registry, weights, carry)
    return ensemble_probabilities(member, key_cols, registry, carry)


def ensemble_probabilities(member_scores: DataFrame, key_cols: list[str], registry: DataFrame,
                           carry_cols: list[str] | None = None) -> DataFrame:
    """Unweighted mean of member probabilities per (sample, ensemble): the
    mean of probabilities, not the sigmoid of the mean margin."""
    carry = list(carry_cols or [])
    members = bounded_broadcast(registry.select("model_id", "ensemble").distinct(), MAX_BROADCAST_WEIGHTS)
    return (
        member_scores.join(members, "model_id")
        .groupBy(*key_cols, *carry, "ensemble")
        .agg(F.avg("probability").alias("probability"), F.count(F.lit(1)).alias("members"))
    )


def predict_proba(samples: DataFrame, registry: DataFrame, weights: DataFrame,
                  key_cols: list[str], carry_cols: list[str] | None = None) -> DataFrame:
    """Probability of label 1 for every (sample, model in ``registry``):
    the sigmoid of the sparse dot product, 0.5 for an empty vector or a
    model without weights."""
    return sample_margins(samples, key_cols, registry, weights, carry_cols)


def predict_ensemble(samples: DataFrame, registry: DataFrame, weights: DataFrame,
                     key_cols: list[str], carry_cols: list[str] | None = None) -> DataFrame:
    """Per (sample, ensemble of ``registry``): the unweighted mean of the
    members' probabilities (not the sigmoid of the mean margin)."""
    return ensemble_scores(samples, key_cols, registry, weights, carry_cols)


def explain_margins(values: DataFrame, weights: DataFrame, top: int) -> DataFrame:
    """Up to ``top`` features per patient that raise the margin of one model
    most: ``patient_id, rank, idx, contribution, probability,
    probability_without``, the last being the probability without that feature.

    ``values`` holds ``patient_id, idx, value`` and ``weights`` one weight per
    ``idx``. Equal contributions go by feature id, which follows the code."""
    parts = values.join(bounded_broadcast(weights, MAX_BROADCAST_WEIGHTS), "idx").select(
        "patient_id", F.struct((-F.col("weight") * F.col("value")).alias("minus"), "idx").alias("part"))
    # A patient has one part per feature at most.
    sums = parts.groupBy("patient_id").agg(F.sum("part.minus").alias("minus"), F.array_sort(F.collect_list("part")).alias("parts"))
    raising = F.filter(F.slice("parts", 1, top), lambda part: part["minus"] < 0)
    return sums.select("patient_id", "minus", F.posexplode(raising).alias("at", "part")).select(
        "patient_id", (F.col("at") + 1).alias("rank"), "part.idx", (-F.col("part.minus")).alias("contribution"),
        sigmoid(-F.col("minus")).alias("probability"),
        sigmoid(F.col("part.minus") - F.col("minus")).alias("probability_without"),
    )
