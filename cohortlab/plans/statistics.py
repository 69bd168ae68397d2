"""Cohort and statistics jobs over the stored event and outcome tables.

Each job takes a SparkSession and the folder holding the tables
(``patient_events.parquet``, ``mortality.parquet``, ...) and returns a
DataFrame. ``*_SQL`` constants state the same result in plain SQL over
views named like the tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import audits, cohorts, stats, survival
from cohortlab.sources.tables import read_events, read_outcomes, read_table, register_views
from cohortlab.sources.workspace import run_folder, write_and_read


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patient_events")


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mortality")


# --- cohort split and labels ------------------------------------------------

ALIVE_EVENTS_SQL = """
SELECT e.patient_id, e.event_id, e.event_description, e.event_date, e.value
FROM patient_events e
WHERE NOT EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)
"""


def alive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.alive_events(_events(spark, data_dir), _outcomes(spark, data_dir))


DEAD_EVENTS_SQL = """
SELECT e.patient_id, e.event_id, e.event_description, e.event_date, e.value
FROM patient_events e
WHERE EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)
"""


def dead_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.dead_events(_events(spark, data_dir), _outcomes(spark, data_dir))


_DEAD_CTE = """
dead AS (
  SELECT patient_id, min(outcome_date) AS outcome_date
  FROM mortality WHERE patient_id IS NOT NULL GROUP BY patient_id
)"""

LABEL_EVENTS_SQL = f"""
WITH {_DEAD_CTE}
SELECT e.patient_id, e.event_id, e.event_date, e.value,
       CAST(CASE WHEN d.patient_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label,
       d.outcome_date
FROM patient_events e LEFT JOIN dead d ON e.patient_id = d.patient_id
"""


def label_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.label_events(_events(spark, data_dir), _outcomes(spark, data_dir))


_INDEX_CTE = f"""{_DEAD_CTE},
idx AS (
  SELECT p.patient_id,
         CAST(CASE WHEN d.patient_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label,
         CASE WHEN d.patient_id IS NULL THEN p.last_date
              ELSE CAST(d.outcome_date - INTERVAL 30 DAY AS DATE) END AS index_date,
         d.outcome_date
  FROM (SELECT patient_id, max(event_date) AS last_date FROM patient_events GROUP BY patient_id) p
  LEFT JOIN dead d ON p.patient_id = d.patient_id
)"""

INDEX_DATES_SQL = f"""
WITH {_INDEX_CTE}
SELECT patient_id, label, index_date FROM idx
"""


def index_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.index_dates(_events(spark, data_dir), _outcomes(spark, data_dir)).select(
        "patient_id", "label", "index_date"
    )


_ALIGNED_CTE = f"""{_INDEX_CTE},
aligned AS (
  SELECT e.patient_id, e.event_id, e.value, i.label,
         CAST(date_diff('day', e.event_date, i.index_date) AS INTEGER) AS time_difference,
         e.event_date, i.outcome_date
  FROM patient_events e JOIN idx i ON e.patient_id = i.patient_id
)"""

ALIGN_EVENTS_SQL = f"""
WITH {_ALIGNED_CTE}
SELECT patient_id, event_id, value, label, time_difference FROM aligned
"""


def align_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _events(spark, data_dir)
    index = cohorts.index_dates(events, _outcomes(spark, data_dir)).select("patient_id", "label", "index_date")
    return cohorts.align_events(events, index).select(
        "patient_id", "event_id", "value", "label", "time_difference"
    )


OBSERVATION_WINDOW_EVENTS_SQL = f"""
WITH {_ALIGNED_CTE}
SELECT patient_id, event_id, value, label, time_difference FROM aligned
WHERE time_difference BETWEEN 0 AND 2000 AND value IS NOT NULL
"""


def observation_window_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.windowed_events(_events(spark, data_dir), _outcomes(spark, data_dir)).select(
        "patient_id", "event_id", "value", "label", "time_difference"
    )


FILL_MISSING_VALUES_SQL = """
SELECT patient_id, event_id, event_description, event_date, coalesce(value, 0.0) AS value
FROM patient_events
"""


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.fill_missing_values(_events(spark, data_dir))


CATEGORY_EVENTS_SQL = """
SELECT patient_id, event_id, event_description, event_date, value
FROM patient_events WHERE starts_with(event_id, 'DIAG')
"""


def category_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.filter_category(_events(spark, data_dir), "DIAG")


PATIENT_LABELS_SQL = """
SELECT DISTINCT patient_id, 1 AS label FROM mortality WHERE patient_id IS NOT NULL
UNION ALL
SELECT DISTINCT e.patient_id, 0 AS label FROM patient_events e
WHERE NOT EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)
"""


def patient_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.patient_labels(_events(spark, data_dir), _outcomes(spark, data_dir))


EVENTS_AFTER_INDEX_SQL = f"""
WITH {_ALIGNED_CTE}
SELECT patient_id, label,
       count(*) FILTER (WHERE time_difference < 0) AS n_after_index,
       count(*) FILTER (WHERE event_date > outcome_date) AS n_after_death
FROM aligned GROUP BY patient_id, label
HAVING count(*) FILTER (WHERE time_difference < 0) > 0
"""


def events_after_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.events_after_index(_events(spark, data_dir), _outcomes(spark, data_dir))


# --- per-patient statistics -------------------------------------------------

_PROFILE_CTE = """
prof AS (
  SELECT e.patient_id,
         CAST(CASE WHEN EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)
              THEN 1 ELSE 0 END AS INTEGER) AS label,
         count(e.event_id) AS event_count,
         count(*) AS event_rows,
         count(DISTINCT e.event_date) AS encounter_count,
         CAST(date_diff('day', min(e.event_date), max(e.event_date)) AS INTEGER) AS record_length
  FROM patient_events e GROUP BY e.patient_id
)"""


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.patient_profiles(_events(spark, data_dir), _outcomes(spark, data_dir))


EVENT_COUNTS_SQL = f"WITH {_PROFILE_CTE} SELECT patient_id, label, event_count FROM prof"
ENCOUNTER_COUNTS_SQL = f"WITH {_PROFILE_CTE} SELECT patient_id, label, encounter_count FROM prof"
RECORD_LENGTHS_SQL = f"WITH {_PROFILE_CTE} SELECT patient_id, label, record_length FROM prof"


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiles(spark, data_dir).select("patient_id", "label", "event_count")


def encounter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiles(spark, data_dir).select("patient_id", "label", "encounter_count")


def record_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiles(spark, data_dir).select("patient_id", "label", "record_length")


EVENT_COUNT_STATS_SQL = f"""
WITH {_PROFILE_CTE}
SELECT label, avg(event_count) AS mean, min(event_count) AS min, max(event_count) AS max
FROM prof GROUP BY label
"""

ENCOUNTER_COUNT_STATS_SQL = f"""
WITH {_PROFILE_CTE}
SELECT label, avg(encounter_count) AS mean, min(encounter_count) AS min, max(encounter_count) AS max
FROM prof GROUP BY label
"""

RECORD_LENGTH_STATS_SQL = f"""
WITH {_PROFILE_CTE}
SELECT label, avg(record_length) AS mean, quantile_cont(record_length, 0.5) AS median,
       min(record_length) AS min, max(record_length) AS max
FROM prof WHERE record_length IS NOT NULL GROUP BY label
"""


def event_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.event_count_stats(_profiles(spark, data_dir))


def encounter_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.encounter_count_stats(_profiles(spark, data_dir))


def record_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.record_length_stats(_profiles(spark, data_dir))


COHORT_STATISTICS_REPORT_SQL = f"""
WITH {_PROFILE_CTE},
agg AS (
  SELECT CASE WHEN label = 1 THEN 'Dead' ELSE 'Alive' END AS cohort,
         avg(event_count) AS ec_mean, min(event_count) AS ec_min, max(event_count) AS ec_max,
         avg(encounter_count) AS en_mean, min(encounter_count) AS en_min, max(encounter_count) AS en_max,
         avg(record_length) AS rl_mean, quantile_cont(record_length, 0.5) AS rl_median,
         min(record_length) AS rl_min, max(record_length) AS rl_max
  FROM prof GROUP BY label
)
SELECT cohort, 'event_count' AS metric, ec_mean AS mean, CAST(NULL AS DOUBLE) AS median,
       CAST(ec_min AS BIGINT) AS min, CAST(ec_max AS BIGINT) AS max FROM agg
UNION ALL
SELECT cohort, 'encounter_count', en_mean, NULL, en_min, en_max FROM agg
UNION ALL
SELECT cohort, 'record_length', rl_mean, rl_median, rl_min, rl_max FROM agg
"""


def run_statistics_job(events: DataFrame, outcomes: DataFrame, out: str) -> DataFrame:
    """The whole statistics job on typed inputs: named views for ad hoc SQL
    (``events``, ``outcomes``, ``alive_events``, ``dead_events``,
    ``cohort_report``), the top-5 code lists per cohort and category, and
    the report table, written under ``out``. Returns the report as read back
    from its written table."""
    spark = events.sparkSession
    register_views(spark, events, outcomes)
    profiles = stats.patient_profiles(events, outcomes)
    stats.top_codes(events, outcomes).write.parquet(f"{out}/top_codes")
    result = write_and_read(stats.cohort_report(profiles), f"{out}/report")
    result.createOrReplaceTempView("cohort_report")
    return result


def cohort_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics job over the stored tables, written under a fresh run
    folder."""
    return run_statistics_job(_events(spark, data_dir), _outcomes(spark, data_dir),
                              run_folder(spark, "cohort_statistics"))


def cohort_statistics_from_csv(spark: SparkSession, events_path: str, outcomes_path: str) -> DataFrame:
    """The statistics job over delivered headerless CSV files, read with the
    fixed positional event and outcome schemas."""
    return run_statistics_job(read_events(spark, events_path), read_outcomes(spark, outcomes_path),
                              run_folder(spark, "cohort_statistics"))


NOTEBOOK_COHORT_METRICS_SQL = f"""
WITH {_PROFILE_CTE}
SELECT CASE WHEN label = 1 THEN 'Dead' ELSE 'Alive' END AS cohort,
       avg(event_rows) AS event_mean, min(event_rows) AS event_min, max(event_rows) AS event_max,
       avg(encounter_count) AS encounter_mean, min(encounter_count) AS encounter_min,
       max(encounter_count) AS encounter_max
FROM prof GROUP BY label
"""


def notebook_cohort_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-row chart table of event rows and distinct event days per patient
    by cohort (absent values read as 0.0), exposed as the view
    ``cohort_metrics`` for charting."""
    events = cohorts.fill_missing_values(_events(spark, data_dir))
    table = stats.notebook_metrics(stats.patient_profiles(events, _outcomes(spark, data_dir)))
    table.createOrReplaceTempView("cohort_metrics")
    return table


TOP_CODES_SQL = """
WITH lab AS (
  SELECT e.event_id,
         CASE WHEN starts_with(e.event_id, 'DIAG') THEN 'DIAG'
              WHEN starts_with(e.event_id, 'LAB') THEN 'LAB'
              WHEN starts_with(e.event_id, 'DRUG') THEN 'DRUG' END AS category,
         CAST(CASE WHEN EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)
              THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM patient_events e
),
c AS (
  SELECT label, category, event_id, count(*) AS event_count
  FROM lab WHERE category IS NOT NULL GROUP BY label, category, event_id
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY label, category
                 ORDER BY event_count DESC, event_id ASC) AS INTEGER) AS rank FROM c
)
SELECT label, category, rank, event_id, event_count FROM r WHERE rank <= 5
"""


def top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_codes(_events(spark, data_dir), _outcomes(spark, data_dir))


CODE_PATIENT_COUNTS_SQL = """
WITH lab AS (
  SELECT e.patient_id, e.event_id,
         CAST(CASE WHEN EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)
              THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM patient_events e WHERE e.event_id IS NOT NULL
)
SELECT label, event_id, count(DISTINCT patient_id) AS patients, count(*) AS events
FROM lab GROUP BY label, event_id
"""


def code_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.code_patient_counts(_events(spark, data_dir), _outcomes(spark, data_dir))


def approx_distinct_patients_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_distinct_patients_per_code(_events(spark, data_dir), _outcomes(spark, data_dir))


def approx_record_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_record_length_quantiles(_profiles(spark, data_dir))


APPROX_TOP_CODES_SQL = """
WITH c AS (SELECT event_id, count(*) AS events FROM patient_events
           WHERE event_id IS NOT NULL GROUP BY event_id)
SELECT event_id, events FROM c
WHERE events >= 0.01 * (SELECT count(*) FROM patient_events WHERE event_id IS NOT NULL)
"""


def approx_top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.frequent_codes(_events(spark, data_dir), min_share=0.01)


SAMPLED_COHORT_STATISTICS_SQL = """
WITH s AS (
  SELECT * FROM patient_events
  WHERE CAST(('0x' || substr(md5('6505:' || CAST(patient_id AS VARCHAR)), 1, 8)) AS BIGINT)
        / 4294967296.0 < 0.1
),
prof AS (
  SELECT s.patient_id,
         CAST(CASE WHEN EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = s.patient_id)
              THEN 1 ELSE 0 END AS INTEGER) AS label,
         count(s.event_id) AS event_count
  FROM s GROUP BY s.patient_id
)
SELECT label, count(*) AS n_patients, avg(event_count) AS mean,
       min(event_count) AS min, max(event_count) AS max
FROM prof GROUP BY label
"""


def sampled_cohort_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    sampled = stats.sample_patients(_events(spark, data_dir), fraction=0.1)
    return stats.sampled_event_count_stats(stats.patient_profiles(sampled, _outcomes(spark, data_dir)))


# --- audits -----------------------------------------------------------------

DUPLICATE_EVENT_ROWS_SQL = """
SELECT patient_id, event_id, event_description, event_date, value, count(*) AS copies
FROM patient_events
GROUP BY patient_id, event_id, event_description, event_date, value
HAVING count(*) > 1
"""


def duplicate_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_event_rows(_events(spark, data_dir))


OUTCOME_CONFLICTS_SQL = """
SELECT m.patient_id, count(*) AS n_rows, count(DISTINCT m.outcome_date) AS n_dates,
       min(m.outcome_date) AS first_date, max(m.outcome_date) AS last_date,
       count(*) FILTER (WHERE m.label IS NULL) AS null_labels,
       EXISTS (SELECT 1 FROM patient_events e WHERE e.patient_id = m.patient_id) AS has_events
FROM mortality m WHERE m.patient_id IS NOT NULL
GROUP BY m.patient_id
HAVING count(*) > 1 OR count(DISTINCT m.outcome_date) > 1 OR count(*) FILTER (WHERE m.label IS NULL) > 0
"""


def outcome_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.outcome_conflicts(_outcomes(spark, data_dir), _events(spark, data_dir))



CODE_MORTALITY_LIFT_SQL = """
WITH lab AS (
  SELECT p.patient_id,
         CASE WHEN EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = p.patient_id) THEN 1 ELSE 0 END AS label
  FROM (SELECT DISTINCT patient_id FROM patient_events) p
),
overall AS (SELECT avg(label) AS rate FROM lab),
pc AS (SELECT DISTINCT patient_id, event_id FROM patient_events WHERE event_id IS NOT NULL),
c AS (
  SELECT pc.event_id, count(*) AS patients, sum(lab.label) AS dead
  FROM pc JOIN lab ON lab.patient_id = pc.patient_id GROUP BY pc.event_id
)
SELECT event_id, patients, CAST(dead AS BIGINT) AS dead, dead / patients AS death_rate,
       CASE WHEN overall.rate > 0 THEN (dead / patients) / overall.rate END AS lift
FROM c, overall
"""


def code_mortality_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes ranked by how much more often their carriers die than patients
    overall, over the full record."""
    return stats.code_mortality_lift(_events(spark, data_dir), _outcomes(spark, data_dir))


def survival_after_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival curve after the first event of each diagnosis; patients still
    alive count only for as long as they were observed."""
    return survival.kaplan_meier(survival.follow_up(_events(spark, data_dir), _outcomes(spark, data_dir)))


SURVIVAL_AFTER_DIAGNOSIS_SQL = """
WITH f AS (
  SELECT patient_id, event_id, min(event_date) AS first_date FROM patient_events
  WHERE starts_with(event_id, 'DIAG') AND event_date IS NOT NULL GROUP BY patient_id, event_id
),
l AS (SELECT patient_id, max(event_date) AS last_date FROM patient_events GROUP BY patient_id),
d AS (SELECT patient_id, min(outcome_date) AS death FROM mortality WHERE patient_id IS NOT NULL GROUP BY patient_id),
x AS (
  SELECT f.event_id, date_diff('day', f.first_date, coalesce(d.death, l.last_date)) AS days, d.death IS NOT NULL AS died
  FROM f JOIN l ON l.patient_id = f.patient_id LEFT JOIN d ON d.patient_id = f.patient_id
),
t AS (SELECT event_id, days, count(*) AS deaths FROM x WHERE died AND days >= 0 GROUP BY event_id, days),
r AS (
  SELECT t.event_id, t.days, t.deaths, count(*) AS at_risk
  FROM t JOIN x ON x.event_id = t.event_id AND x.days >= t.days GROUP BY t.event_id, t.days, t.deaths
)
SELECT a.event_id, CAST(a.days AS INTEGER) AS days, a.at_risk, a.deaths,
       CASE WHEN min(b.at_risk - b.deaths) = 0 THEN 0.0
            ELSE exp(sum(ln(CASE WHEN b.at_risk = b.deaths THEN 1.0 ELSE 1.0 - b.deaths / b.at_risk END))) END AS survival
FROM r a JOIN r b ON b.event_id = a.event_id AND b.days <= a.days
GROUP BY a.event_id, a.days, a.at_risk, a.deaths
"""
