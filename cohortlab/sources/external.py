"""Lasting SQL tables over delivered CSV files.

The tables are external: the catalog only knows where the files lie, so any
session of it can query them by name, files added later belong to them, and
dropping a table leaves its files. Which sessions share a catalog is up to its
configuration; a metastore keeps tables beyond the application.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.sources.landing import strip_cr
from cohortlab.sources.tables import EVENTS_SCHEMA, OUTCOMES_SCHEMA

#: Tables by the kind of their files.
TABLES = {"events": EVENTS_SCHEMA, "mortality": OUTCOMES_SCHEMA}
#: Values are trimmed, and null when they do not fit their column; quotes are doubled inside quotes.
CSV_OPTIONS = {"header": "false", "mode": "PERMISSIVE", "escape": '"', "dateFormat": "yyyy-MM-dd", "recursiveFileLookup": "true",
               "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}


def unpack_deliveries(lines: DataFrame, folder: str) -> None:
    """Writes landing lines as text files again, under ``folder/kind=.../feed_file=...``.
    Lines of a file that was delivered twice are written once."""
    once = lines.dropDuplicates(["kind", "feed_file", "line_no"])
    order = ["kind", "feed_file", "line_no"]  # by ranges, so a large file is written in parts
    once.repartitionByRange(*order).sortWithinPartitions(*order).select(
        strip_cr(F.col("line")).alias("line"), "kind", "feed_file").write.partitionBy("kind", "feed_file").text(folder)


def declare_table(spark: SparkSession, name: str, location: str, kind: str) -> None:
    """Puts external table ``name`` over the files of a kind at ``location``, in
    place of an earlier external table of that name. A table that owns its data
    is left alone and raises an error."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is not an external table")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=location, source="csv", schema=TABLES[kind], **CSV_OPTIONS)


def declare_event_tables(spark: SparkSession, folder: str, database: str = "default") -> None:
    """External tables ``events`` and ``mortality`` over unpacked deliveries."""
    for kind in TABLES:
        declare_table(spark, f"{database}.{kind}", f"{folder}/kind={kind}", kind)


def feed_file() -> Column:
    """The delivered file that a row of an external table comes from."""
    return F.url_decode(F.url_decode(F.regexp_extract("_metadata.file_path", "/feed_file=([^/]*)/", 1)))


def table_contents(spark: SparkSession, database: str = "default") -> DataFrame:
    """Rows, patients and dates of every delivered file, read through the tables."""
    found = []
    for kind, day in (("events", "event_date"), ("mortality", "outcome_date")):
        name = f"{database}.{kind}"
        spark.catalog.refreshTable(name)  # sees files added since this session last read it
        found.append(spark.table(name).groupBy(F.lit(kind).alias("table_name"), feed_file().alias("feed_file")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("patient_id").alias("patients"),
            F.min(day).alias("first_date"), F.max(day).alias("last_date")))
    return found[0].unionByName(found[1])
