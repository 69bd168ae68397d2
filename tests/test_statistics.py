import pytest

from cohortlab.plans import statistics as plans
from oracle import assert_same

CASES = [
    ("alive_events", plans.ALIVE_EVENTS_SQL),
    ("dead_events", plans.DEAD_EVENTS_SQL),
    ("label_events", plans.LABEL_EVENTS_SQL),
    ("index_dates", plans.INDEX_DATES_SQL),
    ("align_events", plans.ALIGN_EVENTS_SQL),
    ("observation_window_events", plans.OBSERVATION_WINDOW_EVENTS_SQL),
    ("fill_missing_values", plans.FILL_MISSING_VALUES_SQL),
    ("category_events", plans.CATEGORY_EVENTS_SQL),
    ("patient_labels", plans.PATIENT_LABELS_SQL),
    ("events_after_index", plans.EVENTS_AFTER_INDEX_SQL),
    ("event_counts", plans.EVENT_COUNTS_SQL),
    ("encounter_counts", plans.ENCOUNTER_COUNTS_SQL),
    ("record_lengths", plans.RECORD_LENGTHS_SQL),
    ("event_count_stats", plans.EVENT_COUNT_STATS_SQL),
    ("encounter_count_stats", plans.ENCOUNTER_COUNT_STATS_SQL),
    ("record_length_stats", plans.RECORD_LENGTH_STATS_SQL),
    ("cohort_statistics_report", plans.COHORT_STATISTICS_REPORT_SQL),
    ("notebook_cohort_metrics", plans.NOTEBOOK_COHORT_METRICS_SQL),
    ("top_codes", plans.TOP_CODES_SQL),
    ("survival_after_diagnosis", plans.SURVIVAL_AFTER_DIAGNOSIS_SQL),
    ("code_patient_counts", plans.CODE_PATIENT_COUNTS_SQL),
    ("approx_top_codes", plans.APPROX_TOP_CODES_SQL),
    ("sampled_cohort_statistics", plans.SAMPLED_COHORT_STATISTICS_SQL),
    ("duplicate_event_rows", plans.DUPLICATE_EVENT_ROWS_SQL),
    ("outcome_conflicts", plans.OUTCOME_CONFLICTS_SQL),
    ("code_mortality_lift", plans.CODE_MORTALITY_LIFT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, sql):
    import os

    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(plans, name)(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_patients_within_bounds(spark, data_root, folder):
    import os

    from oracle import duck_rows

    data_dir = os.path.join(data_root, folder)
    _, exact = duck_rows(data_dir, plans.CODE_PATIENT_COUNTS_SQL)
    exact = {(r[0], r[1]): r[2] for r in exact}
    got = {(r.label, r.event_id): r.patients for r in plans.approx_distinct_patients_per_code(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n <= 50 else 0.05 * n), (k, n, got[k])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, data_root, folder):
    import bisect
    import os

    from oracle import duck_rows

    data_dir = os.path.join(data_root, folder)
    _, rows = duck_rows(data_dir, plans.RECORD_LENGTHS_SQL)
    by_label = {}
    for _, label, length in rows:
        if length is not None:
            by_label.setdefault(label, []).append(length)
    for r in plans.approx_record_length_quantiles(spark, data_dir).collect():
        values = sorted(by_label[r.label])
        n = len(values)
        lo, hi = bisect.bisect_left(values, r.value), bisect.bisect_right(values, r.value)
        # Some rank held by this value lies within q*n +- 0.01*n.
        assert lo <= r.q * n + 0.01 * n + 1 and hi >= r.q * n - 0.01 * n, (r, lo, hi, n)


def test_statistics_job_from_positional_csv(spark, sf_dir, tmp_path):
    from cohortlab.sources.tables import read_table, write_stage

    write_stage(read_table(spark, sf_dir, "patient_events"), str(tmp_path / "events"))
    write_stage(read_table(spark, sf_dir, "mortality"), str(tmp_path / "outcomes"))
    from_csv = plans.cohort_statistics_from_csv(spark, str(tmp_path / "events"), str(tmp_path / "outcomes"))
    from_tables = plans.cohort_statistics_report(spark, sf_dir)
    a = sorted(tuple(r) for r in from_csv.collect())
    b = sorted(tuple(r) for r in from_tables.collect())
    assert len(a) == len(b) == 6
    for x, y in zip(a, b):
        assert x[:2] == y[:2] and x[4:] == y[4:]
        assert x[2] == pytest.approx(y[2]) and (x[3] == y[3] or x[3] == pytest.approx(y[3]))
    assert spark.table("alive_events").count() + spark.table("dead_events").count() == spark.table("events").count()
