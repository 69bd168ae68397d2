import os
import time

import pytest

from cohortlab.plans import models as plans
from cohortlab.sources import svmlight
from oracle import assert_same

CASES = [
    ("parse_svm_samples", plans.PARSE_SVM_SAMPLES_SQL),
    ("svm_feature_stats", plans.SVM_FEATURE_STATS_SQL),
    ("predict_proba", plans.PREDICT_PROBA_SQL),
    ("predict_label", plans.PREDICT_LABEL_SQL),
    ("predict_ensemble", plans.PREDICT_ENSEMBLE_SQL),
    ("roc_curve", plans.ROC_CURVE_SQL),
    ("log_loss", plans.LOG_LOSS_SQL),
    ("evaluate_stored_models", plans.EVALUATE_STORED_MODELS_SQL),
    ("evaluate_stored_ensembles", plans.EVALUATE_STORED_ENSEMBLES_SQL),
    ("bag_samples", plans.BAG_SAMPLES_SQL),
    ("model_store_roundtrip", plans.MODEL_STORE_ROUNDTRIP_SQL),
    ("score_new_patients", plans.SCORE_NEW_PATIENTS_SQL),
    ("feature_drift", plans.FEATURE_DRIFT_SQL),
    ("ensemble_calibration", plans.ENSEMBLE_CALIBRATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(plans, name)(spark, data_dir), data_dir, sql)


NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def python_defects(data_dir):
    """Plain-Python reading of the defect rules."""
    import re

    import duckdb

    rows = duckdb.connect().execute(
        f"SELECT DISTINCT feed_file, line_no, line FROM read_parquet('{data_dir}/svm_samples.parquet')").fetchall()
    out = {}
    for ff, ln, line in rows:
        tokens = re.split(r"[ \t\r]+", re.sub(r"^[ \t\r]+|[ \t\r]+$", "", line))
        label, pairs = tokens[0], tokens[1:]
        ok = bool(re.fullmatch(NUM, label)) and float(label) in (0.0, 1.0) and all(
            re.fullmatch(r"[0-9]+:" + NUM, t) for t in pairs)
        ids = [int(t.split(":")[0]) for t in pairs] if ok else []
        flags = (
            not ok,
            ok and not pairs,
            ok and any(b < a for a, b in zip(ids, ids[1:])),
            ok and len(set(ids)) < len(ids),
            ok and any(i >= 3000 for i in ids),
            line != " ".join(t for t in tokens if t),
        )
        if any(flags):
            out[(ff, ln)] = flags
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_defects_match_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {(r.feed_file, r.line_no): (r.unparseable, r.label_only, r.unsorted, r.repeated_idx, r.out_of_range,
                                      r.irregular_space)
           for r in plans.svm_line_defects(spark, data_dir).collect()}
    assert got == python_defects(data_dir)


def test_defects_of_a_very_long_line(spark):
    """The time for a line grows with its length, not with the square of it."""
    pairs = [f"{i}:1" for i in range(60_000)]
    lines = [("f", 1, "1 " + " ".join(pairs)), ("f", 2, "1 " + " ".join([*pairs[:-2], pairs[-1], pairs[-2]]))]
    began = time.monotonic()
    found = svmlight.svm_line_defects(spark.createDataFrame(lines, "feed_file string, line_no int, line string"))
    got = {r.line_no: (r.unparseable, r.unsorted, r.repeated_idx, r.out_of_range) for r in found.collect()}
    assert got == {1: (False, False, False, True), 2: (False, True, False, True)}
    assert time.monotonic() - began < 60
