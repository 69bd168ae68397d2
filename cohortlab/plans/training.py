"""Training jobs: sharded and multi-epoch SGD, batch logistic regression, a
hyperparameter grid, bagged ensembles and the end-to-end mortality model built
from the event log.

The grid, ensemble and end-to-end jobs store what they train as model tables (a
registry row per model with its parameters and rows seen, and its non-zero
weights) under a fresh run folder and read it back from there; the sharded,
multi-epoch and batch jobs return their weights directly.
"""

from __future__ import annotations

import itertools
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import DEFAULT_SEED, hash_uniform
from cohortlab.operators import batch, cohorts, evaluation, features, sampling, scoring, sgd
from cohortlab.operators.features import train_test_split
from cohortlab.plans.features import run_feature_etl, sample_stages
from cohortlab.plans.models import KEY, test_samples, training_samples
from cohortlab.sources.model_store import load_models, save_models
from cohortlab.sources.tables import read_table
from cohortlab.sources.workspace import run_folder, write_and_read

N_FEATURES = sgd.DEFAULT_N_FEATURES


def registry_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Registry rows ``(model_id, ensemble, eta, mu, penalty, n_features,
    n_rows)`` stamped with the training time."""
    schema = T.StructType(
        [
            T.StructField("model_id", T.IntegerType()),
            T.StructField("ensemble", T.StringType()),
            T.StructField("eta", T.DoubleType()),
            T.StructField("mu", T.DoubleType()),
            T.StructField("penalty", T.StringType()),
            T.StructField("n_features", T.IntegerType()),
            T.StructField("n_rows", T.LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema).withColumn("trained_at", F.current_timestamp())


def _train_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sgd.sample_arrays(training_samples(spark, data_dir), N_FEATURES)


def _nonzero(df: DataFrame) -> DataFrame:
    return df.where(F.col("weight") != 0.0)


def train_sgd_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parallel SGD: shards derived from the row count, one pass each,
    weights averaged by shard rows."""
    samples = sgd.with_params(_train_lines(spark, data_dir), 0.01, 0.0, "l2")
    averaged = sgd.sharded_sgd(samples, KEY, KEY, n_features=N_FEATURES, epochs=1)
    return _nonzero(averaged).select("idx", "weight")


def train_sgd_epochs(spark: SparkSession, data_dir: str, epochs: int = 10) -> DataFrame:
    """Ten epochs of sharded SGD, each from the previous averaged weights;
    one row per (epoch, non-zero weight)."""
    samples = sgd.with_params(_train_lines(spark, data_dir), 0.01, 0.0, "l2")
    out = run_folder(spark, "train_sgd_epochs")

    def keep(epoch, weights):
        _nonzero(weights).select(F.lit(epoch).cast("int").alias("epoch"), "idx", "weight").write.mode(
            "append"
        ).parquet(f"{out}/weights")

    sgd.sharded_sgd(samples, KEY, KEY, n_features=N_FEATURES, epochs=epochs, on_epoch=keep)
    return spark.read.parquet(f"{out}/weights")


def train_batch(spark: SparkSession, data_dir: str, mu: float = 0.01) -> DataFrame:
    """Batch logistic regression over all training lines (L-BFGS)."""
    w = batch.train_batch(training_samples(spark, data_dir), KEY, mu=mu, n_features=N_FEATURES)
    rows = [(i, float(v)) for i, v in enumerate(w)]
    return spark.createDataFrame(rows, "idx int, weight double")


GRID_ETAS = (0.001, 0.01, 0.1)
GRID_MUS = (0.0, 0.01)


def model_selection_report(spark: SparkSession, data_dir: str, bags: int = 5, ratio: float = 0.4,
                           passes: int = 3) -> DataFrame:
    """Held-out AUC for every step size and penalty, for one model on all
    training samples and for an ensemble of ``bags`` models on bags of them.

    All models are trained side by side by sharded SGD: each sample goes to the
    models that use it. Models and ROC points are stored in the run's folder."""
    out = run_folder(spark, "model_selection_report")
    settings = [(e, m) for e in GRID_ETAS for m in GRID_MUS]
    per_setting = bags + 1  # the single model first, then one per bag
    grid = F.array(*[F.struct(F.lit(i * per_setting).alias("base"), F.lit(e).alias("eta"), F.lit(m).alias("mu"))
                     for i, (e, m) in enumerate(settings)])
    lines = write_and_read(_train_lines(spark, data_dir), f"{out}/samples")
    whole = lines.withColumn("model_id", F.lit(-1))
    dealt = whole.unionByName(sampling.bag_samples(lines, bags, ratio)).withColumn("s", F.explode(grid)).select(
        *lines.columns, (F.col("s.base") + F.col("model_id") + 1).alias("model_id"), "s.eta", "s.mu",
        F.lit("l2").alias("penalty"))
    averaged = sgd.sharded_sgd(dealt, KEY, KEY, model_cols=["model_id"], n_features=N_FEATURES, epochs=passes)
    rows = {r["model_id"]: r["rows"] for r in averaged.where("idx = 0").select("model_id", "rows").collect()}
    models = [(i * per_setting + k, f"{i}:{1 if k == 0 else bags}", e, m, "l2", N_FEATURES, int(rows.get(i * per_setting + k, 0)))
              for i, (e, m) in enumerate(settings) for k in range(per_setting)]
    save_models(registry_frame(spark, models), _nonzero(averaged).select(F.col("model_id").cast("int"), "idx", "weight"), out)
    registry, weights = load_models(spark, out)
    scores = write_and_read(
        scoring.predict_ensemble(test_samples(spark, data_dir), registry, weights, KEY, ["label"]), f"{out}/scores")
    points, areas = evaluation.roc_and_auc(scores, by=["ensemble"])
    points.write.parquet(f"{out}/roc_points")
    n_test = scores.select(*KEY).distinct().count()
    names = registry.select("ensemble", "eta", "mu").distinct()
    return names.join(areas, "ensemble", "left").select(
        "eta", "mu", F.split("ensemble", ":")[1].cast("int").alias("members"),
        F.lit(n_test).cast("bigint").alias("n_test"), "auc")


def train_ensemble(samples: DataFrame, n_models: int = 5, ratio: float = 0.4, eta: float = 0.01, mu: float = 0.0,
                   penalty: str = "l2", key_cols=KEY, n_features: int = N_FEATURES):
    """Bag the samples and train one model per bag in parallel: each bag is
    sharded by its own row count (one shard while it is small, so small bags
    get the plain ordered pass) and its shards averaged. Returns
    ``(registry, weights)``; an empty bag keeps its registry row with 0 rows
    and no weights."""
    spark = samples.sparkSession
    bags = sampling.bag_samples(sgd.with_params(samples, eta, mu, penalty), n_models, ratio, key_cols=key_cols)
    averaged = sgd.sharded_sgd(bags, list(key_cols), list(key_cols), model_cols=["model_id"],
                               n_features=n_features, epochs=1, min_shards=1)
    rows = {r["model_id"]: r["rows"] for r in averaged.where(F.col("idx") == 0).select("model_id", "rows").collect()}
    registry = registry_frame(
        spark,
        [(m, f"bag{n_models}", float(eta), float(mu), penalty, n_features, int(rows.get(m, 0))) for m in range(n_models)],
    )
    weights = _nonzero(averaged).select(F.col("model_id").cast("int"), "idx", "weight")
    return registry, weights


def train_ensemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bags the delivered training lines into 5 at ratio 0.4, trains one
    model per bag, stores the ensemble and returns its non-zero weights."""
    registry, weights = train_ensemble(_train_lines(spark, data_dir))
    out = run_folder(spark, "train_ensemble_job")
    save_models(registry, weights, out)
    _, stored = load_models(spark, out)
    return stored.select("model_id", "idx", "weight")


def _event_samples(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, str]:
    events = read_table(spark, data_dir, "patient_events")
    outcomes = read_table(spark, data_dir, "mortality")
    out = run_folder(spark, job)
    return run_feature_etl(events, outcomes, f"{out}/etl"), out


def _dictionary_size(samples: DataFrame) -> int:
    top = samples.select(F.max(F.aggregate("features", F.lit(-1), lambda acc, f: F.greatest(acc, f["idx"])))).first()[0]
    return int(top or 0) + 1


# Ridge penalties tried for the end-to-end model, chosen on training patients.
E2E_MU_GRID = (0.1, 1.0, 10.0)
E2E_VALIDATION_FRACTION = 0.25


def _weights(spark: SparkSession, w) -> DataFrame:
    return sgd.weights_frame(spark, {(0,): np.asarray(w)}, ["model_id"])


def end_to_end_mortality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw events and outcomes to a stored model and its held-out ROC
    and AUC: the feature ETL with its split, then penalised logistic
    regression (L-BFGS) on the training patients. The penalty is chosen by
    AUC on a hash-drawn validation slice of the training patients, and the
    model is refit on all of them; test patients are only scored."""
    stored, out = _event_samples(spark, data_dir, "end_to_end_mortality_model")
    n_features = _dictionary_size(stored)
    held = hash_uniform(F.col("patient_id"), seed=DEFAULT_SEED + 1) <= E2E_VALIDATION_FRACTION
    train = stored.where(F.col("split") == "train").select("patient_id", "label", "features",
                                                           held.alias("held"))
    vectors = batch.prepare_vectors(train, ["patient_id", "held"], n_features)
    validation = train.where(F.col("held"))
    member = F.broadcast(spark.createDataFrame([(0, "mortality")], "model_id int, ensemble string"))
    best_mu, best_auc = E2E_MU_GRID[0], -1.0
    for mu in E2E_MU_GRID:
        # Candidates only need ranking, so their fits stop earlier.
        w = batch.fit_vectors(vectors.where(~F.col("held")), mu, max_iter=50, tol=1e-8, n_features=n_features)
        scored = scoring.sample_margins(validation, ["patient_id"], member, _weights(spark, w), carry_cols=["label"])
        auc = evaluation.roc_auc(scored).first()["auc"]
        if auc is not None and auc > best_auc:
            best_mu, best_auc = mu, auc
    weights = _weights(spark, batch.fit_vectors(vectors, best_mu, max_iter=200, tol=1e-8, n_features=n_features))
    rows = vectors.count()
    vectors.unpersist()
    registry = registry_frame(spark, [(0, "mortality", 0.0, float(best_mu), "l2", n_features, int(rows))])
    save_models(registry, weights, f"{out}/model")
    registry, weights = load_models(spark, f"{out}/model")
    test = stored.where(F.col("split") == "test").select("patient_id", "label", "features")
    scores = scoring.sample_margins(test, ["patient_id"], registry, weights, carry_cols=["label"])
    scores = write_and_read(scores, f"{out}/scores")
    roc, auc = evaluation.roc_and_auc(scores)
    roc.write.mode("overwrite").parquet(f"{out}/roc")
    auc.write.mode("overwrite").parquet(f"{out}/auc")
    return scores.select("patient_id", F.col("label").cast("int"), "probability")


STUDY_OBSERVATION_DAYS = (365, 2000)
STUDY_PREDICTION_DAYS = (30, 90, 180)
# Models trained at a time; each keeps its training samples cached.
STUDY_PARALLEL_FITS = 3


def count_study_windows(events: DataFrame, outcomes: DataFrame, settings: list[tuple[int, int]]) -> DataFrame:
    """``patient_id, event_id, w0, w1, ...``: occurrences in the window of each
    ``(observation days, prediction days)``, from one pass over the events."""
    index = cohorts.index_dates(events, outcomes, 0)
    aligned = cohorts.align_events(
        *cohorts.deal_by_patient(events.select("patient_id", "event_id", "event_date", "value"), index))
    longest = max(history + ahead for history, ahead in settings)
    windowed = cohorts.drop_missing_values(cohorts.observation_window(aligned, longest))
    return features.count_in_windows(
        windowed, {f"w{i}": cohorts.inside_earlier_window(*setting) for i, setting in enumerate(settings)})


def prediction_window_study(spark: SparkSession, data_dir: str, mu: float = 10.0) -> DataFrame:
    """How far ahead death can be predicted, and how much history that takes:
    held-out AUC of one model per observation and prediction window. Each gets
    its own samples, and penalised logistic regression (L-BFGS) on the training
    patients. Models, scores and ROC points are stored in the run's folder."""
    events, outcomes = read_table(spark, data_dir, "patient_events"), read_table(spark, data_dir, "mortality")
    out = run_folder(spark, "prediction_window_study")
    windows = list(itertools.product(STUDY_OBSERVATION_DAYS, STUDY_PREDICTION_DAYS))
    # Cached as dealt by patient, so that no setting has to shuffle its counts.
    counts = count_study_windows(events, outcomes, windows).cache()
    largest = write_and_read(
        counts.groupBy("event_id").agg(*[F.max(c).alias(c) for c in counts.columns[2:]]).withColumn(
            "patient_id", F.lit(None).cast("bigint")), f"{out}/largest_counts")
    labels = write_and_read(cohorts.patient_labels(events, outcomes), f"{out}/labels")

    def train(setting: tuple[int, tuple[int, int]]) -> tuple:
        model, (history, ahead) = setting
        inside, largest_inside = (
            table.where(F.col(f"w{model}") > 0).select("patient_id", "event_id", F.col(f"w{model}").alias("feature_value"))
            for table in (counts, largest))
        stages = sample_stages(inside, labels, largest_inside)
        samples = write_and_read(train_test_split(stages["samples"]), f"{out}/samples/model_id={model}")
        patients, deaths = samples.agg(F.count(F.lit(1)), F.count(F.when(F.col("label") == 1, 1))).first()
        n_features = stages["dictionary"].count()
        vectors = batch.prepare_vectors(samples.where("split = 'train'"), ["patient_id"], max(n_features, 1))
        weights = sgd.weights_frame(
            spark, {(model,): np.asarray(batch.fit_vectors(vectors, mu, max_iter=200, tol=1e-8, n_features=max(n_features, 1)))}, ["model_id"])
        registry = registry_frame(spark, [(model, f"{history}:{ahead}", 0.0, mu, "l2", n_features, vectors.count())])
        vectors.unpersist()
        save_models(registry, weights, f"{out}/models/{model}")
        scoring.predict_proba(samples.where("split = 'test'"), registry, weights, ["patient_id"], ["label"]).write.parquet(
            f"{out}/scores/setting={model}")
        return model, history, ahead, patients, deaths, n_features

    # A fit is a long row of short jobs, so a few side by side keep the cluster busy.
    with ThreadPool(STUDY_PARALLEL_FITS) as pool:
        settings = pool.map(inheritable_thread_target(spark)(train), enumerate(windows), chunksize=1)
    counts.unpersist()
    points, areas = evaluation.roc_and_auc(spark.read.parquet(f"{out}/scores"), by=["model_id"])
    known = spark.createDataFrame(
        settings, "model_id int, observation_days int, prediction_days int, patients long, deaths long, features long")
    points.join(known, "model_id").write.parquet(f"{out}/roc")
    return known.join(areas.select("model_id", "auc"), "model_id", "left").drop("model_id")
