"""Mixing sources to target weights by nested hash thresholds.

Every document has a fixed hash. A source that needs a fraction of its words
takes the documents whose hash lies below a threshold. The threshold is found
from histograms: words are summed by source and hash bucket, the bucket in
which the budget runs out is split further, and so on until it holds a single
hash. No sort of documents is needed, and a larger budget always contains the
documents of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.texts import n_words
from cohortlab.sources.workspace import run_folder, write_and_read

#: Bits of the hash that each histogram resolves, and bits in all.
BUCKET_BITS, HASH_BITS = 10, 60

#: No source is taken more often than this.
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``(source, source_size, target)`` per source.

    Sources in code-point order, null last, take the weights in turn. The
    targets share all words by weight; a target stops at ``MAX_REPEATS`` times
    its source's words and the others share the excess, again by weight. With
    sources ordered by words per weight, the common level of those below their
    limit is the largest of the levels that leave out 0, 1, 2, ... of them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = per_source.withColumn("turn", F.row_number().over(by_name) - 1).withColumn(
        "weight",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int")),
    )
    limit = F.col("source_size") * float(MAX_REPEATS)
    fullest = Window.orderBy(limit / F.col("weight"), "turn")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    after = fullest.rowsBetween(0, Window.unboundedFollowing)
    everything = fullest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    ) / F.sum("weight").over(after)
    return (
        weighted.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(limit, F.col("weight") * F.col("level")).alias("target"))
    )


def _thresholds(sizes: DataFrame, targets: DataFrame, folder: str) -> DataFrame:
    """``(source, ..., copies, prefix, bits, left)``: whole copies of a source,
    and the hash prefix where the budget ``left`` for one more copy runs out."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = (
        targets.withColumn("copies", copies.cast("long"))
        .withColumn("left", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("prefix", F.lit(0).cast("long"))
    )
    by_bucket = Window.partitionBy("source").orderBy("bucket")
    bits = 0
    while bits < HASH_BITS:
        bits += BUCKET_BITS
        shift = HASH_BITS - bits
        at_edge = sizes.alias("d").join(
            state.select(F.col("source").alias("s"), "prefix"),
            F.col("source").eqNullSafe(F.col("s"))
            & (F.shiftright("hash", shift + BUCKET_BITS) == F.col("prefix")),
        )
        sums = (
            at_edge.groupBy("source", F.shiftright("hash", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high"))
            .withColumn("below", F.sum("words").over(by_bucket) - F.col("words"))
        )
        edge = sums.join(
            state.select(F.col("source").alias("s"), "source_size", "target", "copies", "left"),
            F.col("source").eqNullSafe(F.col("s")) & (F.col("below") <= F.col("left")),
        )
        last = F.max_by(F.struct("bucket", "below", "words", "low", "high"), "bucket").alias("edge")
        state = edge.groupBy("source", "source_size", "target", "copies", "left").agg(last).select(
            "source", "source_size", "target", "copies",
            (F.col("left") - F.col("edge.below")).alias("left"),
            F.col("edge.bucket").alias("prefix"),
            F.col("edge.words").alias("edge_words"),
            (F.col("edge.low") != F.col("edge.high")).alias("open"),
        )
        state = write_and_read(state, f"{folder}/thresholds_{bits}")
        if state.filter("open").isEmpty():
            break
    return state.withColumn("shift", F.lit(HASH_BITS - bits))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``id, source, size, source_size, target, copies, taken`` per document.

    ``copies`` says how often the mix takes the document (0 to 3) and
    ``taken`` is that times its words. A source misses its target by at most
    half of the document at its threshold. Only the identifier decides which
    documents of a source are taken, so reruns agree; rows that share an
    identifier are taken together. Null texts have no words. An empty table
    gives an empty result; other columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "mixing")
    sizes = write_and_read(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            n_words(F.col(text_col)).alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("mix")), 64 - HASH_BITS).alias("hash"),
        ),
        f"{folder}/sizes",
    )
    state = _thresholds(sizes, write_and_read(source_targets(sizes, weights), f"{folder}/targets"), folder)
    bucket = F.expr("shiftright(hash, shift)")
    extra = F.when(F.col("copies") >= MAX_REPEATS, 0).when(bucket < F.col("prefix"), 1).when(
        (bucket == F.col("prefix")) & (F.col("edge_words") <= 2 * F.col("left")), 1
    ).otherwise(0)
    return (
        sizes.join(state.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .withColumn("copies", (F.col("copies") + extra).cast("int"))
        .select(
            F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
            "copies", (F.col("copies") * F.col("size")).alias("taken"),
        )
    )
