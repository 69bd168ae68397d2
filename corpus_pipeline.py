"""Prepares a corpus for training, from raw documents to token ids.

``STAGES`` run in order; each takes what the one before has kept, and all but
the last return the columns of ``documents``. ``run`` writes the result of each
stage as Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import bpe, exact_dedup, jobs, mixing, near_dedup, toxicity
from cohortlab.llm.texts import join_narrow
from cohortlab.sources.workspace import run_folder, write_and_read


def _free(docs: DataFrame, name: str) -> str:
    """``name``, with more underscores if the documents have such a column."""
    while name.lower() in (c.lower() for c in docs.columns):
        name = f"_{name}"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents whose toxicity score reaches the threshold. Null and
    empty texts stay; repeated rows share their fate, while other texts of the
    same ``doc_id`` do not. Columns stay as they are."""
    # Structs with null fields match each other, and the digest parts texts that share an identifier.
    key = _free(docs, "_key")
    keyed = docs.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("digest")))
    scored = toxicity.score_toxicity(keyed, jobs.train_toxicity(spark, docs, sf_dir), key)
    toxic = write_and_read(scored.filter("predicted = 1").select(key).distinct(), run_folder(spark, "toxic_documents"))
    return join_narrow(keyed, toxic, key, "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each group of equal texts, repeated rows included.
    Null counts as an empty text. Columns stay as they are."""
    return exact_dedup.drop_exact_duplicates(docs).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each group that shares 80% of its five-word shingles.
    Null and empty texts stay, and so do rows without a ``doc_id`` or with the same
    one: they cannot be told apart, and a text without copies could go with another.
    Columns stay as they are."""
    found = near_dedup.near_duplicates(docs, words=5, percent=80)
    alone = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.first("kept").alias("kept")).filter("n = 1 AND NOT kept")
    dropped = write_and_read(alone.select("doc_id"), run_folder(spark, "near_copies"))
    return join_narrow(docs, dropped, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as the mix of sources asks for. Null is a
    source of its own, a null text has no words, and rows with the same ``doc_id``
    and source are taken equally often. Columns stay as they are."""
    key, copies, copy = (_free(docs, name) for name in ("_key", "_copies", "_copy"))
    row = F.struct("doc_id", "source").alias(key)  # matches null fields too
    mixed = mixing.mix_sources(docs).filter("copies > 0").groupBy(row).agg(F.max("copies").alias(copies))
    taken = write_and_read(mixed, run_folder(spark, "mixed_documents"))
    each = F.explode(F.sequence(F.lit(1), F.col(copies)))
    return join_narrow(docs.select("*", row), taken, key).withColumn(copy, each).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of each row; null counts as an empty text."""
    encoded = bpe.encode_texts(docs, jobs.tokenizer_path())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), run_folder(spark, f"corpus_{name}"))
    return docs
