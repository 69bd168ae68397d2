"""Removal of long passages that occurred before, by a family of sorted indexes.

A passage is a string of ``PASSAGE`` bytes; each byte covered by one that also
starts earlier in the corpus goes. Indexing the suffix at every byte would
multiply the corpus, so suffixes are indexed at anchors only: the anchor of a
passage is the position in it whose next ``GRAM`` bytes have the least hash.
Equal passages have equal anchors, and neighbouring passages mostly share one.
All passages of an anchor form a stretch of text, and two steps suffice:

1. Stretches meet by anchor. A stretch that occurred before is removed whole.
2. Where an anchor has several different stretches, as at the edges of copied
   text, their single passages are compared.

In both steps a task gets its suffixes in corpus order and keeps them in sorted
levels. A new batch is sorted, scanned against the existing levels for matches
and becomes a level of its own; levels of equal size merge, so that there are
only logarithmically many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.texts import join_narrow, utf8
from cohortlab.sources.workspace import run_folder, write_and_read

PASSAGE, GRAM = 100, 36
#: Bytes hashed at once (a longer text is hashed alone), and bits for positions in them.
BUFFER_BYTES, POSITION_BITS = 1 << 20, 28
#: Suffixes that make up a new level.
BATCH_SUFFIXES = 1 << 16

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20_240_301).integers(1, 1 << 63, 256, dtype=np.uint64)
_POSITIONS = np.uint64((1 << POSITION_BITS) - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SubstringHashes:
    """Hashes of any substrings of a buffer, from sums of weighted bytes."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(SubstringHashes._powers) <= len(data):
            n = max(len(data) + 1, BUFFER_BYTES + PASSAGE)
            inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
            for name, base in (("_powers", _ODD), ("_inverses", inverse)):
                factors = np.full(n, base, np.uint64)
                factors[0] = 1
                setattr(SubstringHashes, name, np.multiply.accumulate(factors))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._powers[: len(data)], out=self.sums[1:])

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self._inverses[starts])

    def every(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from each position on."""
        n = len(self.sums) - length
        return _mix((self.sums[length:] - self.sums[:n]) * self._inverses[:n])


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """``(text number, anchor hash, stretch hash, first, last)``: per anchor, where
    its first and last passage start in the text."""
    lengths = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < PASSAGE:
        return (*(np.array([], t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64)),)
    hashes = SubstringHashes(data)
    grams = hashes.every(GRAM)
    least = (grams & ~_POSITIONS) | np.arange(len(grams), dtype=np.uint64)
    span, reach = 1, PASSAGE - GRAM + 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < reach:
        least = np.minimum(least[: span - reach], least[reach - span :])
    owner = np.repeat(np.arange(len(texts)), lengths)
    starts = np.flatnonzero(owner[: len(least)] == owner[PASSAGE - 1 :])  # passages within one text
    anchors = (least[starts] & _POSITIONS).astype(np.int64)
    if not len(starts):
        return (*(np.array([], t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64)),)
    begins = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    first, last = starts[begins], starts[np.concatenate([begins[1:], [len(starts)]]) - 1]
    text = owner[first]
    offset = (np.cumsum(lengths) - lengths)[text]
    return text, grams[anchors[begins]], hashes.at(first, last + PASSAGE), first - offset, last - offset


class SortedLevels:
    """Keys met so far, as sorted levels of doubling sizes."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        """Which of ``keys`` occurred before, in earlier calls or earlier in
        this one; the others are added as a level."""
        batch, firsts = np.unique(keys, return_index=True)
        new = np.ones(len(batch), bool)
        for level in self.levels:
            at = np.searchsorted(level, batch)
            new &= level[np.minimum(at, len(level) - 1)] != batch
        seen = np.ones(len(keys), bool)
        seen[firsts[new]] = False
        if new.any():
            self.levels.append(batch[new])
        while len(self.levels) > 1 and len(self.levels[-2]) <= 2 * len(self.levels[-1]):
            merged = np.concatenate([self.levels.pop(), self.levels.pop()])
            merged.sort(kind="stable")  # merges the two sorted runs
            self.levels.append(merged)
        return seen


def _in_batches(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    waiting, n = [], 0
    for batch in batches:
        waiting.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(waiting)
            waiting, n = [], 0
    if n:
        yield pa.Table.from_batches(waiting)


STRETCH_SCHEMA = "deal long, anchor long, stretch long, id long, first int, last int"


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of each text. One that occurs earlier in the same buffer is
    already known to go: it carries no hash and is dealt by text, so that a very
    common passage does not fill a single task."""
    def buffers(ids, texts):
        start, size = 0, 0
        for i, text in enumerate(texts):
            if size and size + len(text) > BUFFER_BYTES:
                yield ids[start:i], texts[start:i]
                start, size = i, 0
            size += len(text)
        yield ids[start:], texts[start:]

    for batch in batches:
        for ids, texts in buffers(batch.column(0).to_numpy(), utf8(batch.column(1))):
            text, anchor, stretch, first, last = stretches(texts)
            ids = ids[text]
            order = np.lexsort((first, ids, stretch))
            again = np.zeros(len(order), bool)
            again[order[1:]] = stretch[order[1:]] == stretch[order[:-1]]
            deal = np.where(again, ids, anchor.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(deal), pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64), mask=again),
                 pa.array(ids), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                names=["deal", "anchor", "stretch", "id", "first", "last"],
            )


def _match_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches that occurred before (``anchor`` null), and the first ones of
    every anchor that has several."""
    levels, firsts = SortedLevels(), []
    for table in _in_batches(batches, BATCH_SUFFIXES):
        known = table["stretch"].is_null().to_numpy().astype(bool)
        keys = table["stretch"].fill_null(0).to_numpy()
        repeated = known.copy()
        repeated[~known] = levels.repeated(keys[~known])
        rest = table.select(["anchor", "id", "first", "last"])
        firsts.append(rest.filter(pa.array(~repeated)))
        gone = rest.filter(pa.array(repeated))
        yield from gone.set_column(0, "anchor", pa.nulls(len(gone), pa.int64())).combine_chunks().to_batches()
    if firsts:
        found = pa.concat_tables(firsts)
        _, which, times = np.unique(found["anchor"].to_numpy(), return_inverse=True, return_counts=True)
        yield from found.filter(pa.array(times[which] > 1)).combine_chunks().to_batches()


def _match_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of passages that occurred before within stretches of one anchor."""
    levels = SortedLevels()
    for table in _in_batches(batches, BATCH_SUFFIXES // 16):
        parts = [p.as_py() for p in table["part"]]
        lengths = np.array([len(p) for p in parts])
        hashes = SubstringHashes(np.frombuffer(b"".join(parts), np.uint8)).every(PASSAGE)
        n = lengths - PASSAGE + 1  # passages of each stretch
        row = np.repeat(np.arange(len(parts)), n)
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        keys = hashes[np.repeat(np.cumsum(lengths) - lengths, n) + within] ^ table["anchor"].to_numpy().view(np.uint64)[row]
        seen = np.flatnonzero(levels.repeated(keys))
        cuts = np.flatnonzero((seen[1:] != seen[:-1] + 1) | (row[seen[1:]] != row[seen[:-1]])) + 1
        begin = seen[np.concatenate([[0], cuts]).astype(int)] if len(seen) else seen
        end = seen[np.concatenate([cuts, [len(seen)]]).astype(int) - 1] if len(seen) else seen
        first = table["first"].to_numpy()[row[begin]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(table["id"].to_numpy()[row[begin]]), pa.array((first + within[begin]).astype(np.int32)),
             pa.array((first + within[end]).astype(np.int32))],
            names=["id", "first", "last"],
        )


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)``: the maximal runs of bytes to remove from each text that
    has any, as ``start`` and ``stop`` offsets in its UTF-8 form."""
    folder = run_folder(docs.sparkSession, "substring_dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).filter("id IS NOT NULL")
    matched = write_and_read(
        texts.mapInArrow(_cut_stretches, STRETCH_SCHEMA).repartition("deal").sortWithinPartitions("id", "first").drop("deal")
        .mapInArrow(_match_stretches, "anchor long, id long, first int, last int"),
        f"{folder}/stretches",
    )
    several = matched.filter("anchor IS NOT NULL")
    by_text = write_and_read(
        several.groupBy("id").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("parts")), f"{folder}/several"
    )

    def cut_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, text, parts in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2)):
                anchors, firsts, lasts = (parts.values.field(i).to_pylist() for i in range(3))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors, pa.int64()), pa.array([number] * len(firsts), pa.int64()), pa.array(firsts, pa.int32()),
                     pa.array([text[a : b + PASSAGE] for a, b in zip(firsts, lasts)], pa.binary())],
                    names=["anchor", "id", "first", "part"],
                )

    passages = (
        texts.join(by_text, "id").select("id", "text", "parts")
        .mapInArrow(cut_parts, "anchor long, id long, first int, part binary")
        .repartition("anchor").sortWithinPartitions("id", "first")
        .mapInArrow(_match_passages, "id long, first int, last int")
    )
    runs = matched.filter("anchor IS NULL").select("id", "first", "last").union(passages)
    spans = runs.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for runs in batch.column(1):
                first, last = (runs.values.field(i).to_numpy() for i in range(2))
                stop = np.maximum.accumulate(last + PASSAGE)
                begins = np.concatenate([[0], np.flatnonzero(first[1:] > stop[:-1]) + 1])
                stops = stop[np.concatenate([begins[1:], [len(stop)]]) - 1]
                merged.append([{"start": a, "stop": b} for a, b in zip(first[begins].tolist(), stops.tolist())])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(merged, kind)], names=["id", "spans"])

    return spans.mapInArrow(join_runs, "id long, spans array<struct<start: int, stop: int>>")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_removed, n_spans, kept`` per document; ``kept`` holds
    the remaining bytes.

    A byte goes if a string of ``PASSAGE`` bytes that covers it also starts
    earlier: in a document with a smaller identifier, or earlier in the same
    one. Strings are judged on the given texts. Null texts are empty; texts
    shorter than a passage and rows without an identifier stay whole. So do rows
    that share an identifier, as they cannot be told apart, and nothing goes on
    their account. An empty table gives an empty result; other columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "repeated_passages")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = write_and_read(
        texts.filter("id IS NOT NULL").groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("id"), f"{folder}/shared")
    alone = texts if shared.isEmpty() else join_narrow(texts, shared, "id", "left_anti")
    spans = write_and_read(repeated_spans(alone, "id", "text"), f"{folder}/spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for text, runs in zip(utf8(batch.column(1)), batch.column(2).to_pylist()):
                at, kept = 0, []
                for run in runs or []:
                    kept.append(text[at : run["start"]])
                    at = run["stop"]
                rest = b"".join([*kept, text[at:]])
                for name, value in zip(columns, (len(text), len(text) - len(rest), len(runs or []), rest)):
                    columns[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(v, pa.binary() if k == "kept" else pa.int64()) for k, v in columns.items())],
                names=["id", *columns],
            )

    joined = join_narrow(texts, spans, "id", "left").select("id", "text", "spans")
    done = joined.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.withColumnRenamed("id", id_col)
