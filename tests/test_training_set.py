import os

import duckdb
import pytest

from brute import auc
from cohortlab.plans import features, landing, training
from cohortlab.sources import landing as land
from cohortlab.sources.tables import read_table
from oracle import _close, duck_rows, normalise
from test_landing import expected_event_rows


def updated_tables(data_dir, folder):
    """The stored tables with all deliveries added, by plain SQL."""
    folder.mkdir()
    delivered, _ = expected_event_rows(data_dir)
    con = duckdb.connect()
    con.execute("CREATE TABLE new (patient_id BIGINT, event_id VARCHAR, event_description VARCHAR, event_date DATE, value DOUBLE)")
    con.executemany("INSERT INTO new VALUES (?, ?, ?, ?, ?)", list(delivered.values()))
    con.execute(f"COPY (SELECT * FROM '{data_dir}/patient_events.parquet' UNION ALL SELECT * FROM new) TO '{folder}/patient_events.parquet'")
    con.execute("CREATE TABLE dead (patient_id BIGINT, outcome_date DATE, label INTEGER)")
    con.executemany("INSERT INTO dead VALUES (?, ?, ?)", duck_rows(data_dir, landing.INGEST_LANDING_OUTCOMES_SQL)[1])
    con.execute(f"COPY dead TO '{folder}/mortality.parquet'")
    return str(folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_names_every_change(spark, data_root, folder, tmp_path):
    data_dir = os.path.join(data_root, folder)
    new_dir = updated_tables(data_dir, tmp_path / "updated")

    def content(where):
        found = {}
        for patient, code, n in duck_rows(where, features.COUNT_FEATURES_SQL)[1]:
            found.setdefault(patient, {})[code] = n
        return found

    old, new = content(data_dir), content(new_dir)
    old_label = {r[0]: r[1] for r in duck_rows(data_dir, features.BUILD_SAMPLES_SQL)[1]}
    samples = {r[0]: r[1:] for r in duck_rows(new_dir, features.BUILD_SAMPLES_SQL)[1]}
    split = {r[0]: r[3] for r in duck_rows(new_dir, features.TRAIN_TEST_SPLIT_SQL)[1]}
    expected = []
    for patient in old.keys() | new.keys():
        change = ("added" if patient not in old else "removed" if patient not in new
                  else "relabelled" if old_label[patient] != samples[patient][0]
                  else "changed" if old[patient] != new[patient] else "same")
        expected.append((patient, change, *samples.get(patient, (None, None)), split.get(patient)))
    expected = normalise(expected)
    tables = [read_table(spark, data_dir, t) for t in ("patient_events", "mortality", "landing_lines")]
    for _ in range(2):
        got = normalise([tuple(r) for r in features.refresh_training_set(*tables, str(tmp_path / "out")).collect()])
        assert len(got) == len(expected) and all(_close(g, e) for g, e in zip(got, expected))
    assert land.read_event_log(spark, str(tmp_path / "out/event_log")).where("delivered").count() == len(expected_event_rows(data_dir)[0])


def test_death_is_predicted_months_ahead(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "run_folder", lambda spark, job: str(tmp_path / job))
    rows = training.prediction_window_study(spark, os.path.join(data_root, "sf0.1")).collect()
    assert len(rows) == 6
    scores = spark.read.parquet(str(tmp_path / "prediction_window_study/scores")).collect()
    order = [(history, ahead) for history in training.STUDY_OBSERVATION_DAYS for ahead in training.STUDY_PREDICTION_DAYS]
    for r in rows:
        model = order.index((r.observation_days, r.prediction_days))
        assert r.auc == pytest.approx(auc([(s.label, s.probability) for s in scores if s.model_id == model]))
        if r.observation_days == 2000:
            assert r.auc >= (0.70 if r.prediction_days == 30 else 0.65)
