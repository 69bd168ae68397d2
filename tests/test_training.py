import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from brute import auc, pairs, parsed_lines, sgd
from cohortlab.operators.sgd import train_sgd
from cohortlab.plans import training
from cohortlab.plans.models import KEY, training_samples


def dense(df):
    w = np.zeros(3000)
    for r in df.collect():
        w[r["idx"]] = r["weight"]
    return w


@pytest.fixture(scope="module")
def lines(data_root):
    return parsed_lines(os.path.join(data_root, "sf0.01"))


@pytest.mark.parametrize("eta,mu,penalty", [(0.01, 0.0, "l2"), (0.01, 0.001, "l2"), (0.01, 0.1, "legacy")])
def test_one_shard_matches_recurrence(spark, sf_dir, lines, eta, mu, penalty):
    train = [(r[2], r[3]) for r in lines if r[4] > 0.2]
    samples = training_samples(spark, sf_dir)
    got = dense(train_sgd(samples, KEY, eta, mu, penalty, shards=1, n_features=3000))
    assert np.max(np.abs(got - sgd(train, eta, mu, penalty))) < 1e-9


def test_samples_are_dealt_into_shards_unless_told_otherwise(spark, sf_dir):
    samples = training_samples(spark, sf_dir)
    assert np.array_equal(dense(train_sgd(samples, KEY, n_features=3000)), dense(training.train_sgd_sharded(spark, sf_dir)))


def test_sharded_does_not_depend_on_partitioning(spark, sf_dir):
    a = dense(training.train_sgd_sharded(spark, sf_dir))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = dense(training.train_sgd_sharded(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert np.max(np.abs(a - b)) < 1e-12


def test_batch_reaches_the_minimum(spark, sf_dir, lines):
    w = dense(training.train_batch(spark, sf_dir))
    train = [(r[2], pairs(r[3])) for r in lines if r[4] > 0.2]
    grad = 0.02 * w
    for y, ps in train:
        m = sum(w[i] * v for i, v in ps)
        p = 1 / (1 + math.exp(-m))
        for i, v in ps:
            grad[i] += (p - y) * v
    assert np.linalg.norm(grad) < 1e-4


def test_ensemble_registry_and_quality(spark, sf_dir, lines):
    weights = training.train_ensemble_job(spark, sf_dir).collect()
    models = {r.model_id for r in weights}
    assert models <= set(range(5)) and len(models) == 5
    test = [r for r in lines if r[4] <= 0.2]
    ws = {m: np.zeros(3000) for m in models}
    for r in weights:
        ws[r.model_id][r.idx] = r.weight
    scored = [(r[2], np.mean([1 / (1 + math.exp(-sum(w[i] * v for i, v in pairs(r[3])))) for w in ws.values()]))
              for r in test]
    assert auc(scored) > 0.5


def test_quality_at_five_thousand_samples(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    lines = parsed_lines(data_dir)
    train, test = ([(r[2], r[3]) for r in lines if (r[4] > 0.2) == part] for part in (True, False))
    assert len(train) >= 5000

    def test_auc(*weights):
        return auc([(y, np.mean([1 / (1 + math.exp(-sum(w[i] * v for i, v in pairs(f)))) for w in weights])) for y, f in test])

    plain = test_auc(sgd(train, 0.01, 0.0, "l2"))
    assert test_auc(dense(training.train_sgd_sharded(spark, data_dir))) >= plain - 0.02
    stored = training.train_ensemble_job(spark, data_dir)
    assert test_auc(*(dense(stored.where(F.col("model_id") == m)) for m in range(5))) >= plain - 0.03
    report = {(r.eta, r.mu, r.members): r for r in training.model_selection_report(spark, data_dir).collect()}
    assert len(report) == 12 and {r.n_test for r in report.values()} == {len(test)}
    for eta, mu in ((0.001, 0.0), (0.01, 0.0), (0.1, 0.01)):
        alone = test_auc(sgd(train, eta, mu, "l2"))
        assert report[eta, mu, 1].auc >= alone - 0.04 and report[eta, mu, 5].auc >= alone - 0.04


def test_training_vectors_sum_repeated_ids(spark):
    from cohortlab.operators.batch import prepare_vectors

    rows = [(1, 1, [(7, 2.0), (3, 1.0), (7, 0.5)]), (2, 0, []), (3, 0, None), (4, 1, [(-1, 1.0), (10, 1.0), (9, 4.0)])]
    samples = spark.createDataFrame(rows, "id int, label int, features array<struct<idx:int,value:double>>")
    got = {r.id: (r.label, r.features.size, dict(zip(r.features.indices.tolist(), r.features.values.tolist())))
           for r in prepare_vectors(samples, ["id"], 10).collect()}
    assert got == {1: (1.0, 10, {3: 1.0, 7: 2.5}), 2: (0.0, 10, {}), 3: (0.0, 10, {}), 4: (1.0, 10, {9: 4.0})}


def test_more_epochs_do_not_worsen_the_model(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    lines = [(r[2], pairs(r[3]), r[4] > 0.2) for r in parsed_lines(data_dir)]
    weights = training.train_sgd_epochs(spark, data_dir)

    def quality(epoch):
        w = dense(weights.where(F.col("epoch") == epoch))
        scored = [(y, 1 / (1 + math.exp(-sum(w[i] * v for i, v in f))), train) for y, f, train in lines]
        loss = np.mean([-math.log(p if y else 1 - p) for y, p, train in scored if train])
        return loss, auc([(y, p) for y, p, train in scored if not train])

    first, last = quality(1), quality(10)
    assert last[0] <= first[0] and last[1] >= first[1] - 0.01


def test_mortality_model_ranks_unseen_patients(spark, data_root):
    scores = training.end_to_end_mortality_model(spark, os.path.join(data_root, "sf0.1")).collect()
    assert auc([(r.label, r.probability) for r in scores]) >= 0.70
