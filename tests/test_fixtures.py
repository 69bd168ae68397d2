"""Small hand-built inputs for boundaries and odd rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import cohorts, evaluation, features, scoring, sgd, stats
from cohortlab.plans.features import build_feature_stages
from cohortlab.sources import svmlight
from cohortlab.sources.tables import EVENTS_SCHEMA, OUTCOMES_SCHEMA, read_events, write_stage

D = dt.date


@pytest.fixture
def window_events(spark):
    # Made-up patients and events for the window boundaries.
    rows = [
        (1, "LAB1", "lab", D(2010, 1, 1), None),
        (1, "DRUG1", "drug", D(2009, 12, 31), 1.0),
        (1, "DIAG1", "diag", D(2004, 7, 11), 1.0),
        (1, "DIAG1", "diag", D(2004, 7, 10), 1.0),
        (2, "DRUG1", "drug", D(2010, 1, 1), 1.0),
        (2, "DRUG1", "drug", D(2010, 1, 1), 1.0),
        (2, "DRUG2", "drug", D(2010, 1, 2), 1.0),
        (3, "DIAG1", "diag", D(2010, 1, 15), 1.0),
    ]
    outcomes = [(2, D(2010, 1, 31), 1), (3, D(2010, 1, 31), 1), (4, D(2010, 1, 31), 1)]
    return spark.createDataFrame(rows, EVENTS_SCHEMA), spark.createDataFrame(outcomes, OUTCOMES_SCHEMA)


def _lines(stages):
    return {r.patient_id: r.line for r in features.svmlight_lines(stages.samples).collect()}


def test_window_boundaries(window_events):
    events, outcomes = window_events
    index = {r.patient_id: r.index_date for r in cohorts.index_dates(events, outcomes).collect()}
    assert index == {1: D(2010, 1, 1), 2: D(2010, 1, 1), 3: D(2010, 1, 1)}
    assert _lines(build_feature_stages(events, outcomes)) == {1: "0 0:1.000000 1:0.500000", 2: "1 1:1.000000"}
    future = _lines(build_feature_stages(events, outcomes, include_future=True))
    assert future == {1: "0 0:1.000000 1:0.500000", 2: "1 1:1.000000 2:1.000000", 3: "1 0:1.000000"}


def test_patients_without_samples(window_events, spark):
    events, outcomes = window_events
    stages = build_feature_stages(events, outcomes)
    got = {r.patient_id: r.reason
           for r in features.patients_without_samples(events, outcomes, stages.aligned, stages.samples).collect()}
    assert got == {3: "outside_window", 4: "no_events"}


def test_outcome_rows_that_disagree(spark):
    events = spark.createDataFrame(
        [(1, "DIAG1", None, D(2010, 1, 1), 1.0), (2, "DIAG1", None, D(2010, 1, 1), 1.0),
         (3, "DIAG1", None, D(2010, 1, 1), 1.0)], EVENTS_SCHEMA)
    outcomes = spark.createDataFrame(
        [(None, D(2010, 1, 5), 1), (2, D(2010, 2, 1), 1), (2, D(2010, 1, 20), None), (2, D(2010, 1, 20), 1)],
        OUTCOMES_SCHEMA)
    # A null id in the outcomes must not empty the alive cohort.
    assert {r.patient_id for r in cohorts.alive_events(events, outcomes).collect()} == {1, 3}
    # Repeated outcome rows do not multiply events; the earliest date wins.
    labelled = cohorts.label_events(events, outcomes).collect()
    assert len(labelled) == 3
    assert {r.patient_id: (r.label, r.outcome_date) for r in labelled}[2] == (1, D(2010, 1, 20))


def test_dictionary_order_and_categories(spark):
    counts = spark.createDataFrame(
        [(1, "DIAG9", 1), (1, "DIAG10", 2), (2, "diag1", 1), (2, "XDIAG1", 1), (3, "LAB1", 4)],
        "patient_id long, event_id string, feature_value long")
    ids = [r.event_id for r in features.feature_dictionary(counts).orderBy("idx").collect()]
    assert ids == ["DIAG10", "DIAG9", "LAB1", "XDIAG1", "diag1"]
    events = spark.createDataFrame(
        [(1, c, None, D(2010, 1, 1), 1.0) for c in ["DIAG1", "XDIAG1", "diag1", " DIAG1 ", None]], EVENTS_SCHEMA)
    assert [r.event_id for r in cohorts.filter_category(events, "DIAG").collect()] == ["DIAG1"]


def test_top_codes_tie_at_cutoff(spark):
    rows = []
    for code, n in [("DIAG1", 3), ("DIAG2", 2), ("DIAG3", 2), ("DIAG4", 1), ("DIAG5", 1), ("DIAG6", 1)]:
        rows += [(1, code, None, D(2010, 1, 1), 1.0)] * n
    events = spark.createDataFrame(rows, EVENTS_SCHEMA)
    outcomes = spark.createDataFrame([], OUTCOMES_SCHEMA)
    got = [(r.rank, r.event_id, r.event_count) for r in stats.top_codes(events, outcomes).orderBy("rank").collect()]
    assert got == [(1, "DIAG1", 3), (2, "DIAG2", 2), (3, "DIAG3", 2), (4, "DIAG4", 1), (5, "DIAG5", 1)]


def test_record_length_median_interpolates(spark):
    events = spark.createDataFrame(
        [(1, "A", None, D(2000, 1, 1), 1.0), (1, "A", None, D(2000, 1, 7), 1.0),
         (2, "A", None, D(2000, 1, 1), 1.0), (2, "A", None, D(2000, 1, 1) + dt.timedelta(days=2116), 1.0)],
        EVENTS_SCHEMA)
    outcomes = spark.createDataFrame([], OUTCOMES_SCHEMA)
    row = stats.record_length_stats(stats.patient_profiles(events, outcomes)).first()
    assert (row.median, row.min, row.max) == (1061.0, 6, 2116)


def test_two_sgd_steps():
    labels = [1, 0]
    idxs = [np.array([0]), np.array([0, 1])]
    vals = [np.array([1.0]), np.array([1.0, 0.5])]
    expected = {
        (0.0, "l2"): (-0.031088, -0.140544),
        (0.1, "l2"): (-0.056088, -0.140544),
        (0.1, "legacy"): (-0.043588, -0.140544),
    }
    for (mu, penalty), (w0, w1) in expected.items():
        w = sgd.sgd_pass(labels, idxs, vals, np.zeros(2), 0.5, mu, penalty)
        assert round(w[0], 6) == w0 and round(w[1], 6) == w1, (mu, penalty, w)


def test_roc_with_a_tie(spark):
    scores = spark.createDataFrame([(1, 0.9), (1, 0.6), (0, 0.6), (0, 0.2)], "label int, probability double")
    points = sorted((r.fpr, r.tpr) for r in evaluation.roc_curve(scores).collect())
    assert points == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    assert evaluation.roc_auc(scores).first().auc == pytest.approx(0.875)
    one_class = spark.createDataFrame([(1, 0.9), (1, 0.2)], "label int, probability double")
    assert evaluation.roc_auc(one_class).first().auc is None


def test_scoring_edges(spark):
    # Made-up lines: a label-only line, a huge negative margin, a repeated id.
    lines = spark.createDataFrame(
        [("f", 1, None, "1"), ("f", 2, None, "0 0:800.0"), ("f", 3, None, "1 1:1.0 1:1.0")],
        "feed_file string, line_no int, arrived_at timestamp, line string")
    samples = svmlight.parse_svm_samples(lines)
    registry = spark.createDataFrame([(7, "e"), (8, "e")], "model_id int, ensemble string")
    weights = spark.createDataFrame([(7, 0, -1.0), (7, 1, 0.25)], "model_id int, idx int, weight double")
    got = {(r.line_no, r.model_id): (r.margin, r.probability)
           for r in scoring.sample_margins(samples, ["feed_file", "line_no"], registry, weights).collect()}
    assert got[(1, 7)] == (0.0, 0.5) and got[(1, 8)] == (0.0, 0.5)
    assert got[(2, 7)][1] == 0.0
    assert got[(3, 7)] == (0.5, pytest.approx(1 / (1 + math.exp(-0.5))))
    labelled = scoring.predict_label(spark.createDataFrame([(0.5,), (0.5000001,)], "probability double"))
    assert [r.predicted for r in labelled.collect()] == [0, 1]


def test_svm_parsing_rules(spark):
    # Made-up lines covering every parse rule.
    texts = ["1", " 0 3:0.5\t4:1.0 \r", "1 17:", "2 1:1.0", "0 a:1.0", "0 1:1.0:2", "1.0 5:1e-3", "", "0 2:1.0 2:0.5"]
    lines = spark.createDataFrame([("f", i, None, t) for i, t in enumerate(texts)],
                                  "feed_file string, line_no int, arrived_at timestamp, line string")
    parsed = {r.line_no: (r.label, [(f.idx, f.value) for f in r.features])
              for r in svmlight.parse_svm_samples(lines).collect()}
    assert parsed == {0: (1, []), 1: (0, [(3, 0.5), (4, 1.0)]), 6: (1, [(5, 0.001)]),
                      8: (0, [(2, 1.0), (2, 0.5)])}
    defects = {r.line_no: r for r in svmlight.svm_line_defects(lines).collect()}
    assert defects[2].unparseable and defects[1].irregular_space and defects[0].label_only
    assert defects[8].repeated_idx and not defects[8].unparseable


def test_csv_round_trip(spark, tmp_path):
    # Made-up rows: a quoted comma, an empty value, a far-future date.
    path = tmp_path / "events.csv"
    path.write_text('1,DIAG1,"pain, acute",3265-01-02,\n2,LAB7,lab,2010-05-06,4.5\n')
    events = read_events(spark, str(path))
    rows = sorted(tuple(r) for r in events.collect())
    assert rows == [(1, "DIAG1", "pain, acute", D(3265, 1, 2), None), (2, "LAB7", "lab", D(2010, 5, 6), 4.5)]
    out = tmp_path / "stage"
    write_stage(events, str(out))
    again = sorted(tuple(r) for r in read_events(spark, str(out)).collect())
    assert again == rows


def test_svmlight_round_trip(spark, tmp_path):
    samples = spark.createDataFrame(
        [(1, 1, [(0, 1.0), (3, 0.5)]), (2, 0, [(1, 0.007813)])],
        "patient_id long, label int, features array<struct<idx:int,value:double>>")
    svmlight.write_svmlight(samples, str(tmp_path / "s"), order_by="patient_id")
    back = sorted((r.label, [(f.idx, f.value) for f in r.features])
                  for r in svmlight.read_svmlight(spark, str(tmp_path / "s")).collect())
    assert back == [(0, [(1, 0.007813)]), (1, [(0, 1.0), (3, 0.5)])]


def test_split_is_stable(spark):
    samples = spark.range(1, 2001).select(F.col("id").alias("patient_id"), F.lit(0).alias("label"))
    a = {r.patient_id: r.split for r in features.train_test_split(samples).collect()}
    b = {r.patient_id: r.split for r in features.train_test_split(samples.repartition(7)).collect()}
    assert a == b
    assert 0.15 < sum(v == "test" for v in a.values()) / len(a) < 0.25


def test_means_of_common_features(spark):
    rows = [(p, 0, 1.0 if p % 2 else 0.5) for p in range(11)] + [(p, 1, 1.0) for p in range(10)]
    normalized = spark.createDataFrame(rows, "patient_id long, idx int, feature_value double")
    dictionary = spark.createDataFrame([(0, "DIAG1"), (1, "DIAG2")], "idx int, event_id string")
    (row,) = features.feature_means(normalized, dictionary).collect()
    assert (row.idx, row.event_id, row.patients) == (0, "DIAG1", 11)
    assert row.mean_value == pytest.approx(8 / 11)


def test_auc_compares_scores_as_they_are(spark):
    from cohortlab.operators.evaluation import roc_auc

    close = [(1, 4e-10), (1, 3e-10), (0, 2e-10), (0, 1e-10)]
    assert roc_auc(spark.createDataFrame(close, "label int, probability double")).first().auc == 1.0


@pytest.mark.parametrize("n", [5_675, 20_000])
def test_long_sample_lines(spark, n):
    line = "1 " + " ".join(f"{i}:0.5" for i in range(n))
    lines = spark.createDataFrame([("f", 1, line), ("f", 2, line + " 7:")], "feed_file string, line_no int, line string")
    (row,) = svmlight.parse_svm_samples(lines, extra_cols=()).collect()
    assert (row.line_no, len(row.features)) == (1, n)


def test_conform_and_train_entry_point(spark):
    from cohortlab.operators.sgd import train_sgd
    from cohortlab.sources.tables import conform_events

    raw = spark.createDataFrame([("7", "DIAG1", "x", "2010-01-02", "1.5"), ("8", "LAB2", None, "bad", "")],
                                "pid string, code string, d string, day string, v string")
    rows = conform_events(raw, {"patient_id": "pid", "event_id": "code", "event_description": "d",
                                "event_date": "day", "value": "v"}).orderBy("patient_id").collect()
    assert tuple(rows[0]) == (7, "DIAG1", "x", D(2010, 1, 2), 1.5)
    assert rows[1].event_date is None and rows[1].value is None
    samples = spark.createDataFrame([(1, 1, [(0, 1.0)]), (2, 0, [(0, 1.0), (1, 0.5)])],
                                    "k int, label int, features array<struct<idx:int,value:double>>")
    w = {r.idx: r.weight for r in train_sgd(samples, ["k"], eta=0.5, shards=1).collect()}
    assert round(w[0], 6) == -0.031088 and round(w[1], 6) == -0.140544
    averaged = {r.idx: r.weight for r in train_sgd(samples, ["k"], eta=0.5, shards=None).collect()}
    assert averaged == {1: pytest.approx(-0.0625)}
