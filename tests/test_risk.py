import os

import duckdb
import pytest

from cohortlab.operators import scoring
from cohortlab.plans import landing as landing_plans
from cohortlab.plans import risk
from cohortlab.plans.models import SCORE_NEW_PATIENTS_SQL
from cohortlab.sources import landing as land
from oracle import _close, assert_same, duck_rows
from test_landing import expected_event_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(risk.prospective_validation(spark, data_dir), data_dir, risk.PROSPECTIVE_VALIDATION_SQL)


def test_validation_writes_its_curve(spark, sf_dir, tmp_path):
    rows = risk.validate_predictions(spark, sf_dir, str(tmp_path / "out")).collect()
    dead = [r.probability for r in rows if r.died]
    alive = [r.probability for r in rows if not r.died]
    wins = sum((d > a) + (d == a) / 2 for d in dead for a in alive)
    auc = spark.read.parquet(str(tmp_path / "out/auc")).first().auc
    assert auc == (pytest.approx(wins / (len(dead) * len(alive))) if dead and alive else None)
    assert spark.read.parquet(str(tmp_path / "out/roc")).count() == len({r.probability for r in rows}) + 1


def expected_refresh(data_dir, tmp_path):
    """Scores of the stored log and of the log with all delivered events, by SQL."""
    delivered, _ = expected_event_rows(data_dir)
    folder = tmp_path / "updated"
    folder.mkdir()
    con = duckdb.connect()
    con.execute("CREATE TABLE new (patient_id BIGINT, event_id VARCHAR, event_description VARCHAR, "
                "event_date DATE, value DOUBLE)")
    con.executemany("INSERT INTO new VALUES (?, ?, ?, ?, ?)", list(delivered.values()))
    con.execute(f"COPY (SELECT * FROM '{data_dir}/patient_events.parquet' UNION ALL SELECT * FROM new) "
                f"TO '{folder}/patient_events.parquet'")
    for name in ("feature_dictionary", "model_registry", "model_weights"):
        os.symlink(f"{data_dir}/{name}.parquet", folder / f"{name}.parquet")
    before = {r[0]: r[2] for r in duck_rows(data_dir, SCORE_NEW_PATIENTS_SQL)[1]}
    after = {r[0]: r[2] for r in duck_rows(str(folder), SCORE_NEW_PATIENTS_SQL)[1]}
    last = dict(con.execute(f"SELECT patient_id, max(event_date) FROM '{folder}/patient_events.parquet' GROUP BY 1").fetchall())
    dead = {r[0] for r in duck_rows(data_dir, landing_plans.INGEST_LANDING_OUTCOMES_SQL)[1]}
    new = con.execute("SELECT patient_id, count(*) FROM new GROUP BY 1").fetchall()
    return sorted((p, n, last[p], before.get(p), after[p]) for p, n in new if p not in dead)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_matches_sql_and_repeats(spark, data_root, folder, tmp_path):
    data_dir = os.path.join(data_root, folder)
    expected = expected_refresh(data_dir, tmp_path)
    for _ in range(2):
        got = sorted(tuple(r) for r in risk.refresh_risk(
            spark, data_dir, str(tmp_path / "log"), str(tmp_path / "outcomes")).collect())
        assert len(got) == len(expected)
        assert all(_close(g, e) for g, e in zip(got, expected))
    log = land.read_event_log(spark, str(tmp_path / "log"))
    assert log.where("delivered").count() == len(expected_event_rows(data_dir)[0])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (risk.score_with_filled_means, risk.SCORE_WITH_FILLED_MEANS_SQL), (risk.risk_explanations, risk.RISK_EXPLANATIONS_SQL)])
def test_scores_match_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_means_stand_in_for_missing_features(spark):
    values = spark.createDataFrame([(1, 0, 0.5), (1, 2, 1.0), (2, 1, 0.25)], "patient_id long, idx int, value double")
    weights = spark.createDataFrame([(7, 0, 2.0), (7, 1, -1.0), (7, 2, 3.0), (8, 0, 1.0)], "model_id int, idx int, weight double")
    means = spark.createDataFrame([(0, 0.4), (1, 0.2)], "idx int, mean_value double")
    own, based = scoring.with_means_as_base(values, weights, means, 9)
    by_model = {}
    for r in based.collect():
        by_model.setdefault(r.model_id, {})[r.idx] = r.weight
    for patient, dense in ((1, [0.5, 0.2, 1.0]), (2, [0.4, 0.25, 0.0]), (3, [0.4, 0.2, 0.0])):
        for model in by_model.values():
            margin = model.get(9, 0) + sum(model.get(r.idx, 0) * r.value for r in own.where(f"patient_id = {patient}").collect())
            assert margin == pytest.approx(sum(model.get(i, 0) * v for i, v in enumerate(dense)))
