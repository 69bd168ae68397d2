import os
from collections import Counter, defaultdict

import duckdb
import pytest

from brute import sigmoid
from cohortlab.plans import streams
from cohortlab.plans.models import ensemble_members, stored_models
from cohortlab.sources.tables import LANDING_SCHEMA, read_table
from cohortlab.streaming import alerts
from test_landing import expected_event_rows
from test_streaming import split_source


def expected_alerts(data_dir):
    """Scores every patient anew after each file, in plain Python."""
    con = duckdb.connect()
    table = lambda name, columns: con.execute(f"SELECT {columns} FROM '{data_dir}/{name}.parquet'").fetchall()
    book = {code: (idx, top) for code, idx, top in table("feature_dictionary", "event_id, idx, max_value")}
    members = [m for m, e in table("model_registry", "model_id, ensemble") if e == "bag5"]
    weights = {(m, i): w for m, i, w in table("model_weights", "model_id, idx, weight")}
    dead = {p for p, in table("mortality", "patient_id")}
    arrival = dict(con.execute(f"SELECT feed_file, min(arrived_at) FROM '{data_dir}/landing_lines.parquet' GROUP BY 1").fetchall())

    log = defaultdict(list)
    for patient, *event in table("patient_events", "patient_id, event_id, event_date, value"):
        log[patient].append(event)
    reports = con.execute(f"""
        SELECT feed_file, try_cast(trim(f[1]) AS BIGINT) FROM
          (SELECT feed_file, string_split(rtrim(line, chr(13)), ',') AS f FROM '{data_dir}/landing_lines.parquet' WHERE kind = 'mortality')
        WHERE len(f) = 3 AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+')
          AND regexp_full_match(trim(f[2]), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast(trim(f[2]) AS DATE) IS NOT NULL""").fetchall()
    news, deaths = defaultdict(lambda: defaultdict(list)), defaultdict(set)
    for (name, _), (patient, code, _, day, value) in expected_event_rows(data_dir)[0].items():
        news[name][patient].append([code, day, value])
    for name, patient in reports:
        deaths[name].add(patient)

    def risk(events):
        last = max((d for _, d, _ in events if d), default=None)
        counts = Counter(c for c, d, v in events if c in book and d and v is not None and (last - d).days <= 2000)
        margins = [sum(weights.get((m, book[c][0]), 0) * n / book[c][1] for c, n in counts.items()) for m in members]
        return sum(map(sigmoid, margins)) / len(members)

    found = {}
    for name in sorted(arrival, key=lambda n: (arrival[n], n)):
        for patient, events in news[name].items():
            if patient not in dead:
                before = risk(log[patient]) if log[patient] else None
                after = risk(log[patient] + events)
                if after > 0.5 and (before is None or before <= 0.5):
                    found[patient, name] = before, after
            log[patient] += events
        dead |= deaths[name]
    return found


def by_key(df):
    rows = df.collect()
    found = {(r.patient_id, r.feed_file): (r.previous_probability, r.probability) for r in rows}
    assert len(found) == len(rows)
    return found


def assert_alerts(got, expected):
    assert got.keys() == expected.keys()
    for key, pair in expected.items():
        assert got[key] == pytest.approx(pair, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_alerts_match_scoring_anew(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    expected = expected_alerts(data_dir)
    assert expected
    assert_alerts(by_key(streams.stream_risk_alerts(spark, data_dir)), expected)


@pytest.mark.parametrize("newest_first", [False, True])
def test_alerts_do_not_depend_on_batches_or_restarts(spark, sf_dir, tmp_path, newest_first):
    source = split_source(spark, read_table(spark, sf_dir, "landing_lines"), str(tmp_path / "lines"), LANDING_SCHEMA, newest_first)
    registry, weights = stored_models(spark, sf_dir)
    gains = alerts.event_gains(read_table(spark, sf_dir, "feature_dictionary"), ensemble_members(registry, "bag5"), weights)
    tables = [read_table(spark, sf_dir, name) for name in ("patient_events", "mortality")]

    def run():
        alerts.risk_alerts_stream(source(), *tables, gains, str(tmp_path / "records"), str(tmp_path / "checkpoint"))

    with pytest.MonkeyPatch.context() as broken:
        # Stops after the first batch has stored its scores, before it is committed.
        broken.setattr(alerts, "_commit_batch", None)
        with pytest.raises(Exception):
            run()
    for _ in range(2):
        run()
    assert_alerts(by_key(alerts.read_alerts(spark, str(tmp_path / "records"))), expected_alerts(sf_dir))
