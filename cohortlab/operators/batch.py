"""Batch logistic regression: minimise the penalised negative log-likelihood
over all samples with MLlib (distributed L-BFGS over tree aggregates).

The objective ``sum_i loss_i + mu * ||w||^2`` (no intercept) equals, up to
the factor ``n``, MLlib's ``mean_i loss_i + regParam/2 * ||w||^2`` with
``regParam = 2 * mu / n`` when standardisation is off.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cohortlab.operators.sgd import DEFAULT_N_FEATURES
from cohortlab.sources.workspace import run_folder


def sparse_rows(samples: DataFrame, key_cols: list[str], n_features: int = DEFAULT_N_FEATURES) -> DataFrame:
    """``(keys..., label, features)`` with the features laid out as MLlib stores
    a sparse vector: repeated ids summed, ids outside ``0..n_features-1``
    dropped, ids ascending. One row per sample."""
    inside = F.array_sort(F.filter("features", lambda f: (f["idx"] >= 0) & (f["idx"] < n_features)))
    ids, distinct = F.transform("_pairs", lambda f: f["idx"].cast("int")), F.col("_ids")
    summed = F.transform(distinct, lambda i: F.aggregate(
        F.filter("_pairs", lambda f: f["idx"] == i), F.lit(0.0), lambda total, f: total + f["value"]))
    values = F.when(F.size(distinct) == F.size("_pairs"), F.transform("_pairs", lambda f: f["value"].cast("double")))
    return (
        samples.withColumn("_pairs", F.coalesce(inside, F.array().cast(samples.schema["features"].dataType)))
        .withColumn("_ids", F.array_distinct(ids))
        .select(
            *key_cols,
            F.col("label").cast("double").alias("label"),
            F.struct(
                F.lit(0).cast("tinyint").alias("type"),
                F.lit(n_features).alias("size"),
                distinct.alias("indices"),
                values.otherwise(summed).alias("values"),
            ).alias("features"),
        )
    )


# Rows per cached partition of the training set: every L-BFGS iteration is
# one pass over it, so tiny partitions cost more in scheduling than work.
ROWS_PER_PARTITION = 200_000


def prepare_vectors(samples: DataFrame, key_cols: list[str], n_features: int = DEFAULT_N_FEATURES) -> DataFrame:
    """MLlib rows for ``samples``, written once, read back as vectors and cached
    in partitions of about ``ROWS_PER_PARTITION`` rows, ready for several fits."""
    spark = samples.sparkSession
    rows = sparse_rows(samples, key_cols, n_features)
    folder = run_folder(spark, "training_vectors")
    rows.write.parquet(folder)
    fields = [StructField("features", VectorUDT()) if f.name == "features" else f for f in rows.schema]
    vectors = spark.read.schema(StructType(fields)).parquet(folder)
    parts = max(1, math.ceil(vectors.count() / ROWS_PER_PARTITION))
    return vectors.coalesce(parts).cache()


def fit_vectors(data: DataFrame, mu: float = 0.01, max_iter: int = 500, tol: float = 1e-12,
                n_features: int = DEFAULT_N_FEATURES) -> list[float]:
    """Minimiser weights (``n_features`` doubles) of the penalised
    log-likelihood over prepared MLlib rows."""
    n = data.count()
    if n == 0:
        return [0.0] * n_features
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        fitIntercept=False,
        standardization=False,
        regParam=2.0 * mu / n,
        elasticNetParam=0.0,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    return [float(x) for x in lr.fit(data).coefficients.toArray()]


def train_batch(samples: DataFrame, key_cols: list[str], mu: float = 0.01, max_iter: int = 500,
                tol: float = 1e-12, n_features: int = DEFAULT_N_FEATURES) -> list[float]:
    """Minimiser weights (a list of ``n_features`` doubles) of the penalised
    log-likelihood over ``samples``."""
    data = prepare_vectors(samples, key_cols, n_features)
    weights = fit_vectors(data, mu, max_iter, tol, n_features)
    data.unpersist()
    return weights
