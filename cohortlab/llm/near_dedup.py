"""Near-duplicate documents by an inverted join on signature coordinates.

Every distinct set of word shingles gets a MinHash signature. It is posted
under each pair of coordinate and value, and two sets are compared when they
agree in at least ``MATCHES`` of the ``COORDINATES``. Three things keep this
far from comparing all pairs:

* Prefix: sets that agree that often share one of their rarest postings, so
  only ``shared - MATCHES + 1`` of a set's postings are kept, the rarest ones.
  A set with fewer than ``MATCHES`` postings that occur elsewhere has none.
* Skip: a pair is counted only in the first kept posting that both share.
* Long postings are dealt over tasks in pairs of blocks, and a task returns the
  links that join groups, never all pairs within one.

Every link is confirmed on the full shingle sets. Sets with a similarity of
0.8 agree in fewer than ``MATCHES`` coordinates once in about a million pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.components import components
from cohortlab.llm.texts import join_narrow, map_texts, utf8, whole_groups
from cohortlab.sources.workspace import run_folder, write_and_read

COORDINATES, MATCHES = 32, 14
#: Sets of one posting that meet in one task, at most twice as many for two blocks.
BLOCK_SETS = 2048
WORDS_KEPT = 200_000

_random = np.random.default_rng(20_240_229)
_MULTIPLIERS = _random.integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADDENDS = _random.integers(0, 1 << 63, COORDINATES, dtype=np.uint64)
_PLACES = _random.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingles:
    """Sets of 64-bit hashes of the word shingles of texts."""

    def __init__(self, words: int):
        self.words, self.known = words, {}

    def __call__(self, text: bytes) -> np.ndarray:
        """Sorted hashes of the distinct shingles of a text after lower-casing
        A-Z; a shorter text is one shingle, a text without words none."""
        words, known = text.lower().split(), self.known
        if len(known) > WORDS_KEPT:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = self.words if len(words) >= self.words else len(words)
        if not size:
            return hashes
        total = np.full(len(words) - size + 1, size, np.uint64)
        for place in range(size):
            total += hashes[place : len(words) - size + 1 + place] * _PLACES[place]
        return np.unique(_mix(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least value of each of the hash functions over a set."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096, None] * _MULTIPLIERS + _ADDENDS
        np.minimum(least, part.min(0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """``(id, n_shingles, digest, signature)`` per row; no digest for empty sets."""

    def make():
        shingles = Shingles(words)

        def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = [shingles(t) for t in utf8(batch.column(1))]
            flat = np.concatenate([signature(s) for s in sets]) if sets else np.array([], np.int32)
            return pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES), pa.array(flat)
                    ),
                ],
                names=["id", "n_shingles", "digest", "signature"],
            )

        return sign

    return map_texts(docs, make, "id long, n_shingles long, digest binary, signature array<int>")


def _kept_postings(sets: DataFrame) -> DataFrame:
    """``(posting, n, id, mask, signature)``: the rarest shared postings of each
    set that could have a partner; ``mask`` marks their coordinates.

    The joins are by sorting: Spark takes arrays for far smaller than they are
    and would send all signatures through its driver."""
    postings = sets.select("id", F.posexplode("signature").alias("at", "value")).select(
        "id", (F.shiftleft(F.col("at").cast("long"), 32) + F.col("value").cast("long") + (1 << 31)).alias("posting")
    )
    shared = postings.groupBy("posting").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    by_set = postings.join(shared.hint("merge"), "posting").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("n", "posting"))).alias("p")  # one per coordinate at most
    ).filter(F.size("p") >= MATCHES)
    kept = by_set.select("id", F.slice("p", F.lit(1), F.size("p") - MATCHES + 1).alias("p"))
    bit = lambda posting: F.pow(F.lit(2), F.shiftright(posting, 32)).cast("long")
    mask = F.aggregate("p", F.lit(0).cast("long"), lambda total, x: total + bit(x["posting"]))
    return (
        kept.withColumn("mask", mask)
        .join(sets.select("id", "signature").hint("merge"), "id")
        .select("id", "mask", "signature", F.explode("p").alias("p"))
        .select("p.posting", "p.n", "id", "mask", "signature")
    )


def _in_blocks(postings: DataFrame, block_sets: int) -> DataFrame:
    """Rows keyed by ``posting, low, high``: every two sets of a posting meet in a pair of its blocks."""
    blocks = F.ceil(F.col("n") / block_sets).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (
        postings.withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("posting", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "mask", "signature")
    )


def _with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys and ids of the sets that match another one in a posting counted there."""
    for table, bounds in whole_groups(batches, 3):
        at = (table["posting"].to_numpy() >> 32).astype(np.int64)
        masks = table["mask"].to_numpy().astype(np.uint32)
        signatures = table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
        keep = np.zeros(len(table), bool)
        for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - first < 2:
                continue
            earlier = np.uint32((1 << int(at[first])) - 1)
            group, mask = signatures[first:end], masks[first:end]
            for row in range(0, end - first, 64):
                same = np.packbits(group[row : row + 64, None] == group[None], axis=-1, bitorder="little").view("<u4")[..., 0]
                match = np.bitwise_count(same) >= MATCHES
                match &= (same & mask[row : row + 64, None] & mask[None] & earlier) == 0
                match[np.arange(len(match)), row + np.arange(len(match))] = False
                keep[first + row : first + row + len(match)] |= match.any(1)
        yield from table.select(["posting", "low", "high", "id"]).filter(pa.array(keep)).to_batches()


def _links(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links that join the sets of each key into groups, on full sets."""
        for table, bounds in whole_groups(batches, 3):
            ids, packed = table["id"].to_numpy(), table["shingles"]
            found = []
            for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                sets = [np.frombuffer(s.as_py(), np.uint64) for s in packed[first:end]]
                found += [(ids[first + a], ids[first + b]) for a, b in joining_links(sets, percent)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], names=["a", "b"]
            )

    return confirm


def joining_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that suffice to connect all similar ones.

    One pass over all elements gives the overlap of one set with all others;
    the search ends as soon as everything is connected."""
    _, elements = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    marked, group, links = np.zeros(elements.max() + 1, bool), np.arange(len(sets)), []
    for i, (start, size) in enumerate(zip(starts.tolist(), sizes.tolist())):
        own = elements[start : start + size]
        marked[own] = True
        common = np.add.reduceat(marked[elements], starts, dtype=np.int64)
        marked[own] = False
        for j in np.flatnonzero(100 * common >= percent * (size + sizes - common)).tolist():
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                links.append((i, j))
        if len(links) == len(sets) - 1:
            break
    return links


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` per input row.

    Documents are linked when their sets of ``words``-word shingles have a
    similarity of at least ``percent``; ``component_id`` is the smallest
    identifier that links lead to and only that document is kept. Null, empty
    and wordless texts have no shingles and are linked with nothing. Rows
    without an identifier are kept and have no component; rows that repeat an
    identifier are one document. An empty table gives an empty result; other
    columns are ignored. Identifiers must be integers.
    """
    folder = run_folder(docs.sparkSession, "near_dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = write_and_read(_signatures(texts, words), f"{folder}/signatures")
    known = signed.filter("id IS NOT NULL AND digest IS NOT NULL")
    classes = write_and_read(
        known.groupBy("digest").agg(F.min(F.struct("id", "signature")).alias("s")).select("digest", "s.*"),
        f"{folder}/classes",
    )
    keys = ["posting", "low", "high"]
    dealt = _in_blocks(_kept_postings(classes), block_sets).repartition(*keys).sortWithinPartitions(*keys)
    matched = write_and_read(
        dealt.mapInArrow(_with_partner, "posting long, low int, high int, id long"), f"{folder}/matched"
    )

    def make():
        shingles = Shingles(words)
        return lambda batch: pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([shingles(t).tobytes() for t in utf8(batch.column(1))], pa.binary())],
            names=["id", "shingles"],
        )

    wanted = write_and_read(matched.select("id").distinct(), f"{folder}/wanted")
    sets = write_and_read(
        map_texts(join_narrow(texts, wanted, "id").select("id", "text"), make, "id long, shingles binary"), f"{folder}/sets"
    )
    met = matched.join(sets.hint("merge"), "id").select(*keys, "id", "shingles").repartition(*keys).sortWithinPartitions(*keys)
    found = components(met.mapInArrow(_links(percent), "a long, b long"))
    named = classes.select("digest", F.col("id").alias("node")).join(found, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return signed.select("id", "n_shingles", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
