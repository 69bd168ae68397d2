"""Putting cohorts together again, ordering them for export, and other column layouts."""

from datetime import date

from cohortlab.operators import cohorts
from cohortlab.sources.tables import conform_outcomes, order_stage, read_table


def test_cohorts_add_up_to_all_events(spark, small_dir):
    events, outcomes = read_table(spark, small_dir, "patient_events"), read_table(spark, small_dir, "mortality")
    both = cohorts.union_cohorts(cohorts.alive_events(events, outcomes), cohorts.dead_events(events, outcomes))
    assert both.exceptAll(events).isEmpty() and events.exceptAll(both).isEmpty()


def test_ordered_stage_reads_in_order(spark, small_dir):
    stage = read_table(spark, small_dir, "patient_events").where("event_date IS NOT NULL").select("patient_id", "event_date")
    rows = [tuple(r) for r in order_stage(stage, ["patient_id", "event_date"]).collect()]
    assert rows == sorted(rows) and len(rows) == stage.count()


def test_outcomes_from_another_layout(spark):
    raw = spark.createDataFrame([("7", "2010/02/03", "1"), ("x", "never", None)], "pid string, died string, flag string")
    rows = conform_outcomes(raw, {"patient_id": "pid", "outcome_date": "died", "label": "flag"}, "yyyy/MM/dd").collect()
    assert [tuple(r) for r in rows] == [(7, date(2010, 2, 3), 1), (None, None, None)]
