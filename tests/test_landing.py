import csv
import os
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from cohortlab.plans import landing as plans
from oracle import assert_same

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_event_rows(data_dir):
    """Plain-Python reading of the delivered event lines with the csv module."""
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT feed_file, line_no, line FROM read_parquet('{data_dir}/landing_lines.parquet') "
        "WHERE kind = 'events'"
    ).fetchall()
    import datetime

    valid, reasons = {}, Counter()
    for ff, ln, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        if not text.strip():
            reasons["blank"] += 1
            continue
        fields = next(csv.reader([text]))
        if fields[0].strip() == "patient_id":
            reasons["header"] += 1
            continue
        if len(fields) != 5:
            reasons["field_count"] += 1
            continue
        pid, code, desc, day, value = fields
        if not re.fullmatch(r"[+-]?[0-9]+", pid.strip()):
            reasons["bad_patient_id"] += 1
            continue
        try:
            assert re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day.strip())
            d = datetime.date.fromisoformat(day.strip())
        except (AssertionError, ValueError):
            reasons["bad_date"] += 1
            continue
        v = value.strip()
        if v and not NUMBER.fullmatch(v):
            reasons["bad_value"] += 1
            continue
        valid[(ff, ln)] = (int(pid.strip()), code or None, desc or None, d, float(v) if v else None)
    return valid, reasons


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_events_matches_csv_module(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    valid, _ = expected_event_rows(data_dir)
    got = plans.ingest_landing_events(spark, data_dir).collect()
    assert len(got) == len(valid)
    for r in got:
        assert valid[(r.feed_file, r.line_no)] == (r.patient_id, r.event_id, r.event_description, r.event_date, r.value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reject_summary_matches_csv_module(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    _, reasons = expected_event_rows(data_dir)
    got = {r.reason: r.lines for r in plans.landing_reject_summary(spark, data_dir).collect()}
    assert got == dict(reasons)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(plans.ingest_landing_outcomes(spark, data_dir), data_dir, plans.INGEST_LANDING_OUTCOMES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_arrivals_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(plans.late_arrivals(spark, data_dir), data_dir, plans.LATE_ARRIVALS_SQL)


def test_loads_are_idempotent_and_quarantine(spark, data_root, tmp_path):
    from cohortlab.sources import landing as land
    from cohortlab.sources.tables import read_table

    data_dir = os.path.join(data_root, "odd")
    lines = read_table(spark, data_dir, "landing_lines")
    table = str(tmp_path / "events")
    assert land.ingest_event_lines(lines, table) is not None
    first = land.read_event_table(spark, table).count()
    assert land.ingest_event_lines(lines, table) is None
    assert land.read_event_table(spark, table).count() == first
    _, reasons = expected_event_rows(data_dir)
    quarantined = {r.reason: r.n for r in land.read_quarantine(spark, table).groupBy("reason")
                   .agg(F.count("*").alias("n")).collect()}
    assert quarantined == dict(reasons)

    outcomes = str(tmp_path / "outcomes")
    base = read_table(spark, data_dir, "mortality")
    assert land.upsert_outcome_lines(lines, outcomes, base) is not None
    once = sorted(tuple(r) for r in land.read_outcome_table(spark, outcomes, base).collect())
    assert land.upsert_outcome_lines(lines, outcomes, base) is None
    assert sorted(tuple(r) for r in land.read_outcome_table(spark, outcomes, base).collect()) == once


def test_field_count_follows_the_parser(spark):
    from cohortlab.sources import landing as land

    # Made-up lines with stray and unclosed quotes.
    lines = {'1,DIAG"1,x",2010-01-01,1': None, '1,"DIAG1,x,2010-01-01,1': "field_count", "1,DIAG1,x,2010-01-01": "field_count",
             "1,DIAG1,x,2010-01-01,1,2": "field_count", "1,DIAG1,x,2010-01-01,": None, '1,DIAG1,"a, ""b""",2010-01-01,1': None}
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.line: r.reason for r in land.parse_event_lines(table).collect()} == lines
