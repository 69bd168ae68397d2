import os

import pytest

from cohortlab.plans import landing
from cohortlab.sources import external
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_contents_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(landing.external_event_tables(spark, data_dir), data_dir, landing.EXTERNAL_EVENT_TABLES_SQL)


def unpack(spark, folder, kind, name, lines):
    rows = [(name, kind, i, line) for i, line in enumerate(lines)]
    table = spark.createDataFrame(rows * 2, "feed_file string, kind string, line_no int, line string")
    external.unpack_deliveries(table, folder)


def test_tables_outlive_views_and_leave_their_files(spark, tmp_path):
    # Lines are made up for the test.
    events = ['1,LAB1,"a, ""b""",2900-01-02,3.5\r', "", "patient_id,event_id,event_description,event_date,value",
              " 2 , DIAG1,x,2900-02-30,high,more", "3", "1,LAB1,,2900-01-02,"]
    unpack(spark, f"{tmp_path}/all", "events", "site/a b%.csv", events)
    os.makedirs(f"{tmp_path}/all/kind=mortality")
    spark.sql("CREATE DATABASE IF NOT EXISTS hospital")
    external.declare_event_tables(spark, f"{tmp_path}/elsewhere", "hospital")
    external.declare_event_tables(spark, f"{tmp_path}/all", "hospital")  # replaces the first ones
    spark.range(1).createOrReplaceTempView("events")
    other = spark.newSession()
    rows = sorted(tuple(map(str, r)) for r in other.table("hospital.events").collect())
    assert rows == sorted([
        ("1", "LAB1", 'a, "b"', "2900-01-02", "3.5"), ("None", "event_id", "event_description", "None", "None"),
        ("2", "DIAG1", "x", "None", "None"), ("3", "None", "None", "None", "None"), ("1", "LAB1", "None", "2900-01-02", "None")])
    found = external.table_contents(spark, "hospital").collect()
    assert [(r.table_name, r.feed_file, r.rows, r.patients) for r in found] == [("events", "site/a b%.csv", 5, 3)]

    unpack(spark, f"{tmp_path}/more", "events", "site/late.csv", ["9,LAB1,x,2900-01-02,1"])
    os.rename(f"{tmp_path}/more/kind=events/feed_file=site%2Flate.csv", f"{tmp_path}/all/kind=events/feed_file=site%2Flate.csv")
    assert {r.feed_file for r in external.table_contents(spark, "hospital").collect()} == {"site/a b%.csv", "site/late.csv"}

    for name in ("events", "mortality"):
        spark.sql(f"DROP TABLE hospital.{name}")
    assert len(os.listdir(f"{tmp_path}/all/kind=events")) >= 2
    spark.catalog.dropTempView("events")


def test_tables_that_own_their_data_are_left_alone(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS hospital")
    spark.range(3).write.mode("overwrite").saveAsTable("hospital.events")
    with pytest.raises(ValueError):
        external.declare_table(spark, "hospital.events", str(tmp_path), "events")
    assert spark.table("hospital.events").count() == 3
    spark.sql("DROP TABLE hospital.events")
