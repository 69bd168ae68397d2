"""Rows that share or lack an identifier, and columns named like helpers. Texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlab.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies long, copy string, _key string, _copies int"


def prose(draw, n):
    return " ".join("".join(draw.choices("aeinorst", k=draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    texts = [prose(draw, 60) for _ in range(8)]
    near = lambda text: text + " end"
    found = [(1, texts[0]), (2, near(texts[0])), (3, near(texts[0]) + " now"), (3, texts[1]), (4, texts[2]), (4, texts[2]),
             (None, texts[3]), (None, near(texts[3])), (5, None), (6, ""), (7, texts[4])]
    return [(*r, "en", "s", 1, 5, "c", "k", 6) for r in found]


def test_near_copies_take_no_other_text_with_them(spark, rows):
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert left.columns == SCHEMA.replace(" string", "").replace(" long", "").replace(" int", "").split(", ")
    assert sorted(map(str, left.collect())) == sorted(map(str, spark.createDataFrame([r for r in rows if r[0] != 2], SCHEMA).collect()))


def test_passages_of_rows_that_share_an_identifier_stay(spark, rows):
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).groupBy("doc_id").agg(F.sum("n_removed").alias("n")).collect()
    removed = {r["doc_id"]: r["n"] for r in found}
    assert removed.pop(2) == len(rows[0][1]) and not any(removed.values())


def test_stages_keep_columns_named_like_their_helpers(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.select("doc_id", F.lit(0).alias("toxic")).distinct().write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_exact_copies, corpus_pipeline.mix):
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns
        assert {(r["copies"], r["copy"], r["_key"], r["_copies"]) for r in left.collect()} == {(5, "c", "k", 6)}
