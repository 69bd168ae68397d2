"""The operators of this package applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import (
    bpe,
    conversation_repair,
    exact_dedup,
    html_text,
    mixing,
    near_dedup,
    nearest_vectors,
    quality_classifier,
    quality_rules,
    source_divergence,
    substring_dedup,
    token_files,
    toxicity,
)
from cohortlab.llm.texts import documents, join_narrow
from cohortlab.sources.workspace import run_folder


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.judge_quality(documents(spark, data_dir))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix of sources weighted 5, 2, 1 in turn."""
    return mixing.mix_sources(documents(spark, data_dir))


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts; the document with the largest id of each stays."""
    found = exact_dedup.exact_duplicates(documents(spark, data_dir), keep="largest")
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    encoded = bpe.encode_texts(documents(spark, data_dir), tokenizer_file or tokenizer_path())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def store_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, end_id: int = 2
) -> DataFrame:
    """Writes all documents as token files and reads them back: position,
    length and checksum of each document's ids."""
    folder = run_folder(spark, "token_files")
    index = token_files.write_token_files(
        documents(spark, data_dir), folder, tokenizer_file or tokenizer_path(), end_id
    )
    return token_files.read_token_files(index, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _fold(column: str = "doc_id") -> Column:
    """A fixed quarter (0 to 3) of the documents, by the checksum of their id."""
    return F.crc32(F.col(column).cast("string")) % 4


def train_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Models counted on the labelled documents of two quarters and calibrated
    on a third; the fourth is held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter("toxic IS NOT NULL").select("doc_id", "toxic")
    learnt = labels.withColumn("fold", F.coalesce(_fold(), F.lit(0))).filter("fold != 2")
    labelled = join_narrow(docs.select("doc_id", "text"), learnt, "doc_id")
    return toxicity.fit_toxicity(labelled.withColumn("calibrate", F.col("fold") == 3))


def score_documents_for_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out of training."""
    docs = documents(spark, data_dir)
    scored = toxicity.score_toxicity(docs, train_toxicity(spark, docs, data_dir))
    return scored.select("doc_id", F.coalesce(_fold() == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_dedup.near_duplicates(documents(spark, data_dir), words=4, percent=80)


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long passages that occurred before."""
    return substring_dedup.remove_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of three quarters of them."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    learnt = labels.filter(F.coalesce(_fold(), F.lit(0)) != 2)
    return quality_classifier.classify_quality(documents(spark, data_dir), learnt)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation, the edits that repair it and a digest of the result."""
    repairs = conversation_repair.plan_repairs(turns)
    digests = conversation_repair.transcript_digests(conversation_repair.repaired_turns(turns, repairs))
    same = F.col("conv_id").eqNullSafe(F.col("of"))
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return repairs.join(digests.withColumnRenamed("conv_id", "of"), same, "left").select(
        repairs.columns + [F.coalesce("sha256", nothing).alias("repaired_sha256")]
    )


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ, and the terms that set each apart."""
    return source_divergence.source_divergence(documents(spark, data_dir))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
