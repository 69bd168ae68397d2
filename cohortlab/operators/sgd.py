"""Logistic regression by stochastic gradient descent, trained on Spark.

A model has no intercept; its weights start at zero (or at given weights)
and every sample updates them once per pass:

* ``penalty="l2"``: ``p = sigmoid(w.x)`` with the current weights, then every
  weight decays to ``(1 - 2*eta*mu) * w`` and each pair adds
  ``eta * (y - p) * value``. The decay is applied lazily through a running
  scale factor, so a step costs only the sample's non-zero features.
* ``penalty="legacy"``: each pair in written order does
  ``w[i] += eta * (y - p) * value - (mu / k) * |w[i]|`` with ``k`` the
  sample's pair count and ``w[i]`` its value just before that pair.

Samples are hashed into shards derived from the row count (never from the
cluster size), each shard runs one ordered pass in parallel, and the shard
weights are averaged in proportion to shard row counts (Zinkevich et al.,
2010). Repeating that from the averaged weights gives epochs. A single shard is
the plain ordered pass, which only suits small inputs.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.sources.workspace import run_folder, write_and_read

# Executors run the training pass from this module; ship its functions by
# value so they need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_N_FEATURES = 3000
# Rows per shard in parallel training.
SHARD_ROWS = 250_000


def sample_arrays(samples: DataFrame, n_features: int | None = DEFAULT_N_FEATURES) -> DataFrame:
    """Replace ``features`` by parallel ``idxs``/``vals`` arrays (Arrow hands
    them to pandas as numpy arrays), dropping ids outside ``0..n_features-1``."""
    feats = F.col("features")
    if n_features is not None:
        feats = F.filter(feats, lambda f: (f["idx"] >= 0) & (f["idx"] < n_features))
    return samples.withColumn("_f", feats).select(
        *[c for c in samples.columns if c != "features"],
        F.transform("_f", lambda f: f["idx"]).cast("array<int>").alias("idxs"),
        F.transform("_f", lambda f: f["value"]).cast("array<double>").alias("vals"),
    )


def _stable_sigmoid(m: float) -> float:
    if m >= 0:
        return 1.0 / (1.0 + math.exp(-m))
    e = math.exp(m)
    return e / (1.0 + e)


def sgd_pass(labels, idx_lists, val_lists, w: np.ndarray, eta: float, mu: float, penalty: str) -> np.ndarray:
    """One ordered pass over samples, updating a copy of ``w``."""
    return _pass(zip(labels, idx_lists, val_lists), w, eta, mu, penalty)


def _pass(samples: Iterable[tuple], w: np.ndarray, eta: float, mu: float, penalty: str) -> np.ndarray:
    """``sgd_pass`` over ``(label, idxs, vals)``, taken one by one."""
    w = np.array(w, dtype=np.float64, copy=True)
    if penalty == "legacy":
        for y, idx, val in samples:
            idx = np.asarray(idx, dtype=np.int64)
            val = np.asarray(val, dtype=np.float64)
            p = _stable_sigmoid(float(np.dot(w[idx], val)))
            g = eta * (float(y) - p)
            k = len(idx)
            if k == 0:
                continue
            shrink = mu / k
            for i, v in zip(idx.tolist(), val.tolist()):
                w[i] = w[i] + g * v - shrink * abs(w[i])
        return w
    if penalty != "l2":
        raise ValueError(f"unknown penalty {penalty!r}")
    decay = 1.0 - 2.0 * eta * mu
    scale = 1.0
    for y, idx, val in samples:
        idx = np.asarray(idx, dtype=np.int64)
        val = np.asarray(val, dtype=np.float64)
        p = _stable_sigmoid(scale * float(np.dot(w[idx], val)))
        scale *= decay
        if scale == 0.0:
            w[:] = 0.0
            scale = 1.0
        elif scale < 1e-100:
            w *= scale
            scale = 1.0
        if len(idx):
            np.add.at(w, idx, eta * (float(y) - p) * val / scale)
    return w * scale


def _weights_schema(group_cols: list[T.StructField]) -> T.StructType:
    return T.StructType(
        list(group_cols)
        + [
            T.StructField("idx", T.IntegerType()),
            T.StructField("weight", T.DoubleType()),
            T.StructField("rows", T.LongType()),
        ]
    )


def train_groups(batches: Iterable[pd.DataFrame], group_cols: list[str], init_cols: list[str], init: dict,
                 n_features: int) -> Iterator[pd.DataFrame]:
    """The weights of every group after one pass, from batches of rows that
    come group by group and in order. Only one batch is held at a time, so a
    group may have any number of samples."""
    columns = [*group_cols, "eta", "mu", "penalty", "label", "idxs", "vals"]
    n_keys = len(group_cols)
    rows = itertools.chain.from_iterable(zip(*[pdf[c] for c in columns]) for pdf in batches)
    for key, group in itertools.groupby(rows, key=lambda row: row[:n_keys]):
        first = next(group)
        eta, mu, penalty = first[n_keys:n_keys + 3]
        count = itertools.count(1)
        samples = (row[-3:] for row, _ in zip(itertools.chain([first], group), count))
        names = dict(zip(group_cols, key))
        start = init.get(tuple(names[c] for c in init_cols))
        w = _pass(samples, np.zeros(n_features) if start is None else start, float(eta), float(mu), str(penalty))
        out = pd.DataFrame({"idx": np.arange(n_features, dtype=np.int32), "weight": w})
        yield out.assign(**names, rows=np.int64(next(count) - 1))


def _grouped_pass(staged: DataFrame, group_cols: list[str], init_cols: list[str], order_cols: list[str],
                  init: dict, n_features: int) -> DataFrame:
    """One ordered pass per group; each group starts from ``init[key]``
    (keyed by the ``init_cols`` values) or from zeros."""
    schema = _weights_schema([staged.schema[c] for c in group_cols])
    names = schema.fieldNames()

    def run(batches):
        for weights in train_groups(batches, group_cols, init_cols, init, n_features):
            yield weights[names]

    # Spark sorts each group, on disk if need be, and hands it over in batches.
    ordered = staged.repartition(*group_cols).sortWithinPartitions(*group_cols, *order_cols)
    return ordered.mapInPandas(run, schema)


def _as_init(table, model_cols: list[str], n_features: int) -> dict:
    """``{model key: dense weights}`` from an Arrow table of weight rows."""
    out: dict = {}
    if table.num_rows == 0:
        return out
    pdf = table.to_pandas()
    for key, part in pdf.groupby(model_cols, sort=False):
        key = key if isinstance(key, tuple) else (key,)
        w = out.setdefault(tuple(k.item() if hasattr(k, "item") else k for k in key), np.zeros(n_features))
        w[part["idx"].to_numpy(dtype=np.int64)] = part["weight"].to_numpy(dtype=np.float64)
    return out


def with_params(samples: DataFrame, eta: float, mu: float = 0.0, penalty: str = "l2") -> DataFrame:
    """Attach constant hyperparameters (grids carry their own columns)."""
    return samples.withColumn("eta", F.lit(float(eta))).withColumn("mu", F.lit(float(mu))).withColumn(
        "penalty", F.lit(penalty)
    )


def shard_count(rows: int, min_shards: int = 2, shard_rows: int = SHARD_ROWS) -> int:
    """Shards derived from the row count alone, so results do not depend on
    the cluster's size."""
    return max(min_shards, math.ceil(rows / shard_rows))


def sharded_sgd(samples: DataFrame, key_cols: list[str], order_cols: list[str],
                model_cols: list[str] | None = None, n_features: int = DEFAULT_N_FEATURES,
                epochs: int = 1, min_shards: int = 2, shard_rows: int = SHARD_ROWS,
                init: dict | None = None, on_epoch=None) -> DataFrame:
    """Parallel SGD with weight averaging, ``epochs`` times.

    Each sample goes to shard ``xxhash64(key) mod S``; every (model, shard)
    runs one ordered pass from the current weights; the weights are averaged
    per model in proportion to shard row counts (an unseen feature counts as
    zero in its shard). Returns ``(model cols..., idx, weight, rows)`` with
    the dense final weights. ``on_epoch(epoch, weights_df)`` sees every
    epoch's averaged weights."""
    model_cols = list(model_cols or [])
    keys = model_cols or ["_model"]
    weights = dict(init or {})
    if not model_cols:
        samples = samples.withColumn("_model", F.lit(0))
        weights = {(0,): w for w in weights.values()}
    # Read once, however many epochs follow.
    samples = write_and_read(samples, f"{run_folder(samples.sparkSession, 'sgd_samples')}/all")
    per_model = samples.groupBy(*keys).count().collect()
    largest = max((r["count"] for r in per_model), default=0)
    shards = shard_count(largest, min_shards, shard_rows)
    staged = samples.withColumn("_shard", F.pmod(F.xxhash64(*[F.col(k) for k in key_cols]), F.lit(shards)))
    averaged = None
    for epoch in range(1, epochs + 1):
        shard_weights = _grouped_pass(staged, keys + ["_shard"], keys, order_cols, weights, n_features)
        averaged = shard_weights.groupBy(*keys, "idx").agg(
            (F.sum(F.col("weight") * F.col("rows")) / F.sum("rows")).alias("weight"),
            F.sum("rows").alias("rows"),
        )
        collected = averaged.toArrow()
        weights = _as_init(collected, keys, n_features)
        spark = samples.sparkSession
        averaged = spark.createDataFrame(collected.to_pandas(), averaged.schema)
        if on_epoch is not None:
            on_epoch(epoch, averaged if model_cols else averaged.drop("_model"))
    return averaged if model_cols else averaged.drop("_model")


def weights_frame(spark, weights: dict, model_cols: list[str], nonzero: bool = True) -> DataFrame:
    """Turn ``{model key: vector}`` into ``(model cols..., idx, weight)``
    rows, keeping non-zero weights only by default. The input is bounded by
    models x features."""
    parts = []
    for key, w in weights.items():
        ids = np.flatnonzero(w) if nonzero else np.arange(len(w))
        part = pd.DataFrame({c: np.full(len(ids), k, dtype=np.int32) for c, k in zip(model_cols, key)})
        part["idx"] = ids.astype(np.int32)
        part["weight"] = w[ids].astype(np.float64)
        parts.append(part)
    schema = T.StructType(
        [T.StructField(c, T.IntegerType()) for c in model_cols]
        + [T.StructField("idx", T.IntegerType()), T.StructField("weight", T.DoubleType())]
    )
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(pd.concat(parts, ignore_index=True), schema)


def train_sgd(samples: DataFrame, key_cols: list[str], eta: float = 0.01, mu: float = 0.0, penalty: str = "l2",
              epochs: int = 1, shards: int | None = None, n_features: int | None = None,
              order_cols: list[str] | None = None) -> DataFrame:
    """Fit one logistic regression model by SGD from zero weights and return
    its non-zero weights ``(idx, weight)``. ``samples`` holds ``key_cols``,
    ``label`` and ``features``. They are dealt into ``shards``, by default at
    least two and as many as their number asks for; each trains ``epochs`` ordered
    passes (by ``order_cols``, default the keys), averaged after each.
    ``n_features`` defaults to one more than the largest id in the data."""
    order = list(order_cols or key_cols)
    if n_features is None:
        top = samples.select(F.max(F.array_max(F.transform("features", lambda f: f["idx"])))).first()[0]
        n_features = int(top or 0) + 1
    prepared = with_params(sample_arrays(samples, n_features), eta, mu, penalty)
    averaged = sharded_sgd(prepared, list(key_cols), order, n_features=n_features, epochs=epochs,
                           min_shards=2 if shards is None else shards,
                           shard_rows=SHARD_ROWS if shards is None else 1 << 62)
    return averaged.where(F.col("weight") != 0.0).select("idx", "weight")
