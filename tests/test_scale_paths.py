"""The plans used only at large sizes give the same results as the small
ones, checked by forcing them on small tables."""

import os
import weakref

import numpy as np
import pandas as pd
import pytest

from cohortlab.operators import cohorts, evaluation, features, ordering, scoring, sgd
from cohortlab.plans import models as model_plans
from cohortlab.plans import training
from cohortlab.plans.features import build_feature_stages
from cohortlab.sources.tables import read_table


def test_dictionary_by_ranges_matches_window(spark, sf_dir, monkeypatch):
    events, outcomes = read_table(spark, sf_dir, "patient_events"), read_table(spark, sf_dir, "mortality")
    counts = build_feature_stages(events, outcomes).counts
    small = {r.event_id: r.idx for r in features.feature_dictionary(counts).collect()}
    monkeypatch.setattr(ordering, "SMALL_ORDER_ROWS", 0)
    ranged = {r.event_id: r.idx for r in features.feature_dictionary(counts).collect()}
    assert ranged == small
    assert sorted(small.values()) == list(range(len(small)))


def test_grouped_roc_by_ranges_matches_window(spark, sf_dir, monkeypatch):
    scores = model_plans.predict_proba(spark, sf_dir).join(
        model_plans.delivered_samples(spark, sf_dir).select("feed_file", "line_no", "label"),
        ["feed_file", "line_no"])
    scores = scores.checkpoint()

    def collect():
        roc = {(r.model_id, r.threshold): (r.fpr, r.tpr)
               for r in evaluation.roc_curve(scores, by=["model_id"]).collect()}
        auc = {r.model_id: r.auc for r in evaluation.roc_auc(scores, by=["model_id"]).collect()}
        return roc, auc

    small = collect()
    monkeypatch.setattr(ordering, "SMALL_ORDER_ROWS", 0)
    ranged = collect()
    assert ranged[0].keys() == small[0].keys()
    for k, v in small[0].items():
        assert ranged[0][k] == pytest.approx(v)
    for k, v in small[1].items():
        assert ranged[1][k] == pytest.approx(v)


def test_join_scoring_matches_dense(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    samples = model_plans.delivered_samples(spark, data_dir)
    registry = read_table(spark, data_dir, "model_registry")
    weights = read_table(spark, data_dir, "model_weights")
    key = ["feed_file", "line_no"]
    dense = {(r.feed_file, r.line_no, r.model_id): r.probability
             for r in scoring.sample_margins(samples, key, registry, weights, method="dense").collect()}
    joined = {(r.feed_file, r.line_no, r.model_id): r.probability
              for r in scoring.sample_margins(samples, key, registry, weights, method="join").collect()}
    assert dense.keys() == joined.keys()
    assert all(abs(dense[k] - joined[k]) < 1e-12 for k in dense)
    ens_dense = {(r.feed_file, r.line_no, r.ensemble): r.probability
                 for r in scoring.ensemble_scores(samples, key, registry, weights, method="dense").collect()}
    ens_join = {(r.feed_file, r.line_no, r.ensemble): r.probability
                for r in scoring.ensemble_scores(samples, key, registry, weights, method="join").collect()}
    assert ens_dense.keys() == ens_join.keys()
    assert all(abs(ens_dense[k] - ens_join[k]) < 1e-12 for k in ens_dense)


def test_counts_of_many_events_take_more_tasks(spark, small_dir, monkeypatch):
    events, outcomes = read_table(spark, small_dir, "patient_events"), read_table(spark, small_dir, "mortality")

    def counts():
        return features.count_features(cohorts.windowed_events(events, outcomes))

    few = sorted(map(tuple, counts().collect()))
    monkeypatch.setattr(cohorts, "TASK_EVENTS", events.count() // 20)
    many = counts()
    assert many.rdd.getNumPartitions() >= 20
    assert sorted(map(tuple, many.collect())) == few


def test_scaled_values_of_many_events_take_more_tasks(spark, small_dir, monkeypatch):
    events, dictionary = (read_table(spark, small_dir, name) for name in ("patient_events", "feature_dictionary"))

    def values():
        return model_plans.stored_space_values(events, model_plans.last_event_dates(events), dictionary)

    few = sorted(map(tuple, values().collect()))
    monkeypatch.setattr(cohorts, "TASK_EVENTS", events.count() // 100)
    many = values()
    assert many.rdd.getNumPartitions() > 8
    assert sorted(map(tuple, many.collect())) == few


def test_windows_counted_together_match_each_alone(spark, small_dir):
    events, outcomes = read_table(spark, small_dir, "patient_events"), read_table(spark, small_dir, "mortality")
    settings = [(365, 180), (2000, 30)]
    together = training.count_study_windows(events, outcomes, settings).collect()
    for i, (history, ahead) in enumerate(settings):
        alone = build_feature_stages(events, outcomes, days=history, prediction_days=ahead).counts.collect()
        assert sorted((r.patient_id, r.event_id, r[f"w{i}"]) for r in together if r[f"w{i}"]) == sorted(map(tuple, alone))


def test_training_holds_one_batch_of_a_shard():
    alive = weakref.WeakSet()

    def batches():
        for at in range(0, 60, 10):
            assert len(alive) <= 1
            batch = pd.DataFrame({"shard": [i // 35 for i in range(at, at + 10)], "eta": 0.1, "mu": 0.01, "penalty": "l2",
                                  "label": [i % 2 for i in range(at, at + 10)], "idxs": [np.array([i % 3]) for i in range(at, at + 10)],
                                  "vals": [np.array([1.0 + i]) for i in range(at, at + 10)]})
            alive.add(Held(batch))
            yield batch

    class Held:
        """Lives as long as the batch it belongs to."""

        def __init__(self, batch):
            batch.attrs["held"] = self

        def __deepcopy__(self, memo):
            return None

    out = list(sgd.train_groups(batches(), ["shard"], ["shard"], {}, 3))
    assert [(o["shard"][0], o["rows"][0]) for o in out] == [(0, 35), (1, 25)]
    for o, rows in zip(out, (range(35), range(35, 60))):
        whole = sgd.sgd_pass([i % 2 for i in rows], [np.array([i % 3]) for i in rows], [np.array([1.0 + i]) for i in rows],
                             np.zeros(3), 0.1, 0.01, "l2")
        assert o["weight"].tolist() == whole.tolist()
