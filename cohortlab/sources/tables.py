"""Typed readers for the stored tables and the headerless CSV inputs.

Every reader applies a fixed schema: nothing is inferred, so a malformed file
cannot silently change a column's type, and Parquet scans prune to the
columns a plan actually uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_description", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("value", T.DoubleType()),
    ]
)

OUTCOMES_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("outcome_date", T.DateType()),
        T.StructField("label", T.IntegerType()),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

SVM_LINES_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("idx", T.IntegerType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("max_value", T.LongType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.IntegerType()),
        T.StructField("ensemble", T.StringType()),
        T.StructField("eta", T.DoubleType()),
        T.StructField("mu", T.DoubleType()),
        T.StructField("penalty", T.StringType()),
        T.StructField("n_features", T.IntegerType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("trained_at", T.TimestampType()),
    ]
)

WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.IntegerType()),
        T.StructField("idx", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "patient_events": EVENTS_SCHEMA,
    "mortality": OUTCOMES_SCHEMA,
    "landing_lines": LANDING_SCHEMA,
    "svm_samples": SVM_LINES_SCHEMA,
    "feature_dictionary": DICTIONARY_SCHEMA,
    "model_registry": REGISTRY_SCHEMA,
    "model_weights": WEIGHTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored Parquet table ``<data_dir>/<name>.parquet`` with its
    fixed schema (or the file's own schema for tables not listed here)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_events(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Headerless five-column event CSV: patient, code, description, date,
    value. Standard double-quote quoting; an empty field is null."""
    return (
        spark.read.schema(EVENTS_SCHEMA)
        .option("header", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", mode)
        .csv(path)
    )


def read_outcomes(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Headerless three-column outcome CSV: patient, death date, label."""
    return (
        spark.read.schema(OUTCOMES_SCHEMA)
        .option("header", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", mode)
        .csv(path)
    )


def write_stage(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write a pipeline stage as headerless delimited text, nulls as empty
    fields. The dictionary stage uses a space separator. Existing data at
    ``path`` is kept unless another ``mode`` is asked for."""
    (
        df.write.mode(mode)
        .option("header", "false")
        .option("sep", sep)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def register_views(spark: SparkSession, events: DataFrame, outcomes: DataFrame, **extra: DataFrame) -> None:
    """Expose inputs and derived tables as temporary views for ad hoc SQL,
    replacing earlier definitions: ``events``, ``outcomes``, ``alive_events``,
    ``dead_events`` and any keyword given."""
    from cohortlab.operators.cohorts import alive_events, dead_events

    events.createOrReplaceTempView("events")
    outcomes.createOrReplaceTempView("outcomes")
    alive_events(events, outcomes).createOrReplaceTempView("alive_events")
    dead_events(events, outcomes).createOrReplaceTempView("dead_events")
    for name, df in extra.items():
        df.createOrReplaceTempView(name)


def conform_events(df: DataFrame, columns: dict[str, str] | None = None,
                   date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Fit any event table to ``patient_id, event_id, event_description,
    event_date, value``: ``columns`` maps each of those names to the source
    column (same name by default); values are cast, and string dates are
    parsed with ``date_format`` (an unparseable date becomes null)."""
    from pyspark.sql import functions as F

    names = {c: c for c in EVENTS_SCHEMA.fieldNames()}
    names.update(columns or {})
    return df.select(*[_conform(F, df, names[f.name], f, date_format) for f in EVENTS_SCHEMA.fields])


def conform_outcomes(df: DataFrame, columns: dict[str, str] | None = None,
                     date_format: str = "yyyy-MM-dd") -> DataFrame:
    """The twin of ``conform_events`` for ``patient_id, outcome_date,
    label``."""
    from pyspark.sql import functions as F

    names = {c: c for c in OUTCOMES_SCHEMA.fieldNames()}
    names.update(columns or {})
    return df.select(*[_conform(F, df, names[f.name], f, date_format) for f in OUTCOMES_SCHEMA.fields])


def _conform(F, df: DataFrame, source: str, field: T.StructField, date_format: str):
    col = F.col(source)
    if isinstance(field.dataType, T.DateType) and isinstance(df.schema[source].dataType, T.StringType):
        return F.try_to_date(col, date_format).alias(field.name)
    return col.try_cast(field.dataType).alias(field.name)


def order_stage(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sort a stage ascending by ``keys`` for export; use only in front of a
    sink, as it is a full range-partitioned sort."""
    return df.orderBy(*keys)
