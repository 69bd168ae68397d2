"""Jobs over delivered landing files: loading events and outcomes exactly
once, reject summaries and late-arrival reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.sources import external
from cohortlab.sources import landing as land
from cohortlab.sources.tables import read_table
from cohortlab.sources.workspace import run_folder


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def ingest_landing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the delivered event files into a typed event table with
    quarantine and returns the table."""
    table = run_folder(spark, "event_table")
    land.ingest_event_lines(_landing(spark, data_dir), table)
    return land.read_event_table(spark, table)


def ingest_landing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges delivered mortality lines into the stored outcomes, one row per
    patient with the earliest death date."""
    table = run_folder(spark, "outcome_table")
    base = read_table(spark, data_dir, "mortality")
    land.upsert_outcome_lines(_landing(spark, data_dir), table, base)
    return land.read_outcome_table(spark, table, base)


INGEST_LANDING_OUTCOMES_SQL = r"""
WITH l AS (
  SELECT DISTINCT feed_file, line_no, line FROM landing_lines WHERE kind = 'mortality'
),
p AS (SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS parts FROM l),
v AS (
  SELECT CAST(trim(parts[1]) AS BIGINT) AS patient_id, TRY_CAST(trim(parts[2]) AS DATE) AS outcome_date
  FROM p
  WHERE len(parts) = 3
    AND regexp_full_match(trim(parts[1]), '[+-]?[0-9]+')
    AND regexp_full_match(trim(parts[2]), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
u AS (
  SELECT patient_id, outcome_date FROM v WHERE outcome_date IS NOT NULL
  UNION ALL
  SELECT patient_id, outcome_date FROM mortality WHERE patient_id IS NOT NULL
)
SELECT patient_id, min(outcome_date) AS outcome_date, 1 AS label FROM u GROUP BY patient_id
"""


def landing_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = land.parse_event_lines(land.distinct_lines(_landing(spark, data_dir), "events"))
    return (
        parsed.where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("feed_file").alias("files"))
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that arrived after the delivery day named in their path (the
    third path segment), with the delay in days (arrival dates in UTC)."""
    files = _landing(spark, data_dir).groupBy("feed_file").agg(
        F.first("kind").alias("kind"),
        F.min("arrived_at").alias("arrived_at"),
        F.count_distinct("line_no").alias("lines"),
    )
    day = F.try_to_date(F.try_element_at(F.split("feed_file", "/"), F.lit(3)), "yyyy-MM-dd")
    arrival_day = F.to_date(F.to_utc_timestamp("arrived_at", F.current_timezone()))
    return (
        files.withColumn("delivery_day", day)
        .withColumn("days_late", F.datediff(arrival_day, F.col("delivery_day")))
        .where(F.col("days_late") > 0)
        .select("feed_file", "kind", "delivery_day", "arrived_at", F.col("days_late").cast("int"), "lines")
    )


LATE_ARRIVALS_SQL = """
WITH f AS (
  SELECT feed_file, min(kind) AS kind, CAST(split_part(feed_file, '/', 3) AS DATE) AS delivery_day,
         min(arrived_at) AS arrived_at, count(DISTINCT line_no) AS lines
  FROM landing_lines GROUP BY feed_file
)
SELECT feed_file, kind, delivery_day, arrived_at,
       CAST(date_diff('day', delivery_day, CAST(arrived_at AS DATE)) AS INTEGER) AS days_late, lines
FROM f WHERE CAST(arrived_at AS DATE) > delivery_day
"""


def external_event_tables(spark: SparkSession, data_dir: str, database: str = "default") -> DataFrame:
    """Unpacks the deliveries into files, puts lasting tables over them and lists
    what each file holds."""
    files = run_folder(spark, "delivered_files")
    external.unpack_deliveries(_landing(spark, data_dir), files)
    external.declare_event_tables(spark, files, database)
    return external.table_contents(spark, database)


EXTERNAL_EVENT_TABLES_SQL = r"""
WITH l AS (
  SELECT DISTINCT kind, feed_file, line_no, regexp_replace(line, '\r$', '') AS line FROM landing_lines
),
f AS (  -- a field is quoted text or runs to the next comma
  SELECT kind, feed_file, line_no,
         [trim(trim(x, ','), ' "' || chr(9)) FOR x IN regexp_extract_all(',' || line, ',(?:\s*"(?:[^"]|"")*"[^,]*|[^,]*)')] AS v
  FROM l WHERE regexp_matches(line, '\S')
),
t AS (
  SELECT kind, feed_file, CASE WHEN regexp_full_match(v[1], '[+-]?[0-9]+') THEN TRY_CAST(v[1] AS BIGINT) END AS patient_id,
         CASE WHEN kind = 'events' THEN v[4] ELSE v[2] END AS d
  FROM f
)
SELECT kind AS table_name, feed_file, count(*) AS rows, count(DISTINCT patient_id) AS patients,
       min(CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d AS DATE) END) AS first_date,
       max(CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d AS DATE) END) AS last_date
FROM t GROUP BY kind, feed_file
"""
