"""Exact deduplication by a tree of merged digest runs.

Every input partition yields a run: its distinct digests with the identifier
to keep and a row count. Runs then meet in rounds, ``fan_in`` neighbours at a
time, and equal digests collapse at every level, so the copies of one text
arrive at the last level as at most ``fan_in`` rows, however many there are.
At each level the work is spread by digest, the last one included.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.texts import join_narrow, map_texts, utf8
from cohortlab.sources.workspace import run_folder, write_and_read


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, digest, n_bytes)`` per row: SHA-256 and length of the text after
    lower-casing A-Z only; a null text counts as empty."""

    def make():
        def digests(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [t.lower() for t in utf8(batch.column(1))]  # bytes.lower() touches A-Z only
            return pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                    pa.array([len(t) for t in texts], pa.int64()),
                ],
                names=["id", "digest", "n_bytes"],
            )

        return digests

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return map_texts(source, make, f"id {id_type}, digest binary, n_bytes long")


def merge_runs(digests: DataFrame, keep: str = "smallest", fan_in: int = 16) -> DataFrame:
    """``(digest, n_bytes, keep_id, group_size)`` per distinct text, from
    digests that carry the number of their ``run``. The length is compared
    along with the digest at every level."""
    best = {"smallest": F.min, "largest": F.max}[keep]
    level = digests.groupBy("run", "digest", "n_bytes").agg(
        best("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        level = (
            level.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy("run", "digest", "n_bytes")
            .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
        runs = -(-runs // fan_in)
    return level.drop("run")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """One row per input row: ``id_col, keep_id, group_size, kept, digest``.

    Texts are equal when identical after lower-casing A-Z only. Of each group
    the row with the smallest (or largest) identifier stays. Null texts equal
    empty ones. Rows without an identifier stay only if no row of their group
    has one; rows that repeat an identifier share its fate. An empty table
    gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    digests = write_and_read(
        text_digests(docs, id_col, text_col).withColumn("run", F.spark_partition_id()),
        run_folder(spark, "exact_dedup"),
    )
    groups = merge_runs(digests, keep)
    return digests.join(groups, ["digest", "n_bytes"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns kept.

    Rows that repeat both identifier and text count as copies too: one stays.
    An identifier shared by different texts keeps each of them that has no
    copy under a smaller identifier.
    """
    spark = docs.sparkSession
    found = write_and_read(exact_duplicates(docs, id_col, text_col), run_folder(spark, "exact_dedup_groups"))
    rows_per_id = found.groupBy(id_col).count()
    if not rows_per_id.filter((F.col("count") > 1) | F.col(id_col).isNull()).isEmpty():
        # The identifier alone does not tell which row to drop.
        return _one_row_per_text(docs, found, id_col, text_col)
    dropped = write_and_read(found.filter("NOT kept").select(id_col), run_folder(spark, "exact_dedup_dropped"))
    return join_narrow(docs, dropped, id_col, "left_anti")


def _one_row_per_text(docs: DataFrame, found: DataFrame, id_col: str, text_col: str) -> DataFrame:
    kept = found.filter("kept").select(F.col(id_col).alias("_id"), F.col("digest").alias("_digest")).distinct()
    digest = F.sha2(
        F.translate(F.coalesce(F.col(text_col), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        256,
    )
    return (
        docs.withColumn("_digest", F.unhex(digest))
        .join(kept.withColumnRenamed("_digest", "_kept"),
              F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_kept")), "left_semi")
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
