"""Token ids as binary files whose documents can be read one by one.

A shard is a file of independent zstandard frames, each holding the ids of
some whole documents as little-endian 32-bit integers. It ends with a seek
table in a skippable frame (the public zstandard seekable format): compressed
size, plain size and checksum of every frame. Any zstandard tool can unpack a
shard, and a reader that knows where a document lies unpacks one frame only.

An index table says where each document lies. Shards are named by the task
attempt that wrote them and the index lists only those of finished tasks, so
lost executors leave no wrong data behind.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.bpe import LOOSE_SPACE, space_pieces
from cohortlab.llm.texts import SLICE_ROWS
from cohortlab.sources.workspace import run_folder, write_and_read

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
#: Table descriptor: the highest bit says that entries carry checksums.
WITH_CHECKSUMS = 0x80
#: A frame closes at the first document that brings it to this many ids.
FRAME_IDS = 1 << 18

INDEX_SCHEMA = "id {kind}, shard string, part int, frame int, first long, n_tokens long"


def _open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and plain path of a folder that every executor can reach."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return pafs.FileSystem.from_uri(uri) if "://" in uri else (pafs.LocalFileSystem(), uri)


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class ShardWriter:
    """Writes frames and, at the end, the seek table."""

    def __init__(self, uri: str, name: str):
        fs, folder = _open_folder(uri)
        fs.create_dir(folder, recursive=True)
        self.file = fs.open_output_stream(f"{folder}/{name}", compression=None)
        self.compress = zstandard.ZstdCompressor(level=1).compress
        self.frames: list[tuple[int, int, int]] = []

    def write_frame(self, data: bytes) -> None:
        packed = self.compress(data)
        self.file.write(packed)
        self.frames.append((len(packed), len(data), _checksum(data)))

    def close(self) -> None:
        table = b"".join(struct.pack("<III", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), WITH_CHECKSUMS, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.file.close()


class ShardReader:
    """Reads single frames of a shard and keeps the last one."""

    def __init__(self, uri: str, name: str):
        fs, folder = _open_folder(uri)
        self.file = fs.open_input_file(f"{folder}/{name}")
        size = self.file.size()
        n, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC or flags != WITH_CHECKSUMS:
            raise ValueError(f"{name} does not end with a seek table")
        entries = np.frombuffer(self.file.read_at(12 * n, size - 9 - 12 * n), "<u4").reshape(n, 3)
        self.entries = entries.astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.entries[:, 0])])
        self.unpack = zstandard.ZstdDecompressor().decompress
        self.at, self.ids = -1, np.array([], "<u4")

    def frame(self, number: int) -> np.ndarray:
        if number != self.at:
            packed, plain, checksum = self.entries[number].tolist()
            data = self.unpack(self.file.read_at(packed, int(self.starts[number])), max_output_size=plain)
            if _checksum(data) != checksum:
                raise ValueError(f"frame {number} is damaged")
            self.at, self.ids = number, np.frombuffer(data, "<u4")
        return self.ids


def _bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where stretches of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _cut_texts(texts: list[str]) -> pa.ListArray:
    """``space_pieces`` of every text. Arrow cuts those where each space begins a word."""
    loose = np.array([LOOSE_SPACE.search(text) is not None for text in texts], bool)
    plain = pc.split_pattern(pa.array([t for t, odd in zip(texts, loose) if not odd], pa.string()), " ")
    if not loose.any():
        return plain
    others = pa.array([space_pieces(t) for t, odd in zip(texts, loose) if odd], plain.type)
    return pa.concat_arrays([plain, others]).take(pa.array(np.argsort(np.argsort(loose, kind="stable"))))


class BatchTokenizer:
    """The ``tokenizers`` library on the distinct pieces of many texts."""

    #: Pieces remembered, their longest, and how many are encoded together.
    PIECES, CHARS, JOINED = 1_000_000, 64, 200

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.begins = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        for token, number in vocabulary.items():
            self.begins[number] = token.startswith("Ġ")  # stands for a space
        self.known: dict[str, int] = {}  # where the ids of a piece are
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        """Ids of pieces that follow a space. Those without a space inside are
        joined by spaces, encoded together and cut where a token begins with one."""
        plain = [" " not in p for p in pieces]
        joined = [p for p, one in zip(pieces, plain) if one]
        groups = [" " + " ".join(joined[i : i + self.JOINED]) for i in range(0, len(joined), self.JOINED)]
        ids = np.concatenate([np.array([], "<u4"), *self._encode(groups)])
        lists = pa.ListArray.from_arrays(np.append(np.flatnonzero(self.begins[ids]), len(ids)).astype(np.int32), ids)
        if len(lists) != len(joined):
            raise ValueError("the tokenizer does not begin a token at every space")
        if len(joined) == len(pieces):
            return lists
        odd = self._encode([" " + p for p, one in zip(pieces, plain) if not one])
        order = np.argsort(np.argsort(~np.array(plain), kind="stable"))
        return pa.concat_arrays([lists, pa.array(odd, lists.type)]).take(pa.array(order))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers. Each distinct
        piece is looked up once, or encoded if it is new, and its ids are then
        copied to wherever it stands."""
        cut = _cut_texts(texts)
        starts = cut.offsets.to_numpy()
        first = np.zeros(len(cut.values), bool)
        first[starts[:-1]] = True
        heads = self._encode(cut.values.filter(pa.array(first)).to_pylist())
        coded = cut.values.filter(pa.array(~first)).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        at = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        missing = np.flatnonzero(at < 0)
        new = [distinct[i] for i in missing.tolist()]
        new_ids = self._encode_pieces(new)
        at[missing] = len(self.known_ids) + np.arange(len(new))
        ids = pa.concat_arrays([self.known_ids, new_ids])
        places = at[coded.indices.to_numpy()]
        tokens = ids.take(pa.array(places))
        bounds = tokens.offsets.to_numpy()[_bounds(np.diff(starts) - 1)].tolist()
        tokens = tokens.values.to_numpy()
        room = max(self.PIECES - len(self.known), 0)
        short = [i for i, piece in enumerate(new) if len(piece) <= self.CHARS][:room]
        if short:
            self.known.update(zip([new[i] for i in short], range(len(self.known), self.PIECES)))
            self.known_ids = pa.concat_arrays([self.known_ids, new_ids.take(pa.array(short))])
        return [head.tobytes() + tokens[a:b].tobytes() for head, a, b in zip(heads, bounds, bounds[1:])]


@functools.cache
def batch_tokenizer(tokenizer_file: str) -> BatchTokenizer:
    """One tokenizer per Python worker, so that tasks share its pieces."""
    return BatchTokenizer(tokenizer_file)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encodes every text, writes the ids in ascending order of ``id_col`` and
    returns the index: ``id, shard, part, frame, first, n_tokens, start``.

    ``end_id`` is appended to each document. ``first`` counts ids within the
    frame and ``start`` those of all documents before. Null texts are written
    as empty; null identifiers come first and repeated ones side by side; an
    empty table gives an empty index; other columns are ignored. ``folder``
    must be reachable from every executor.
    """
    spark = docs.sparkSession
    end = b"" if end_id is None else end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenize, part = batch_tokenizer(tokenizer_file), TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}.zst"
        writer, waiting, first = None, [], 0
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(at, SLICE_ROWS)
                writer = writer or ShardWriter(folder, name)
                frames, firsts, lengths = [], [], []
                for ids in tokenize([t or "" for t in batch.column(1).to_pylist()]):
                    waiting.append(ids + end)
                    frames.append(len(writer.frames))
                    firsts.append(first)
                    lengths.append((len(ids) + len(end)) // 4)
                    first += lengths[-1]
                    if first >= FRAME_IDS:
                        writer.write_frame(b"".join(waiting))
                        waiting, first = [], 0
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([name] * n), pa.array([part] * n, pa.int32()),
                     pa.array(frames, pa.int32()), pa.array(firsts, pa.int64()), pa.array(lengths, pa.int64())],
                    names=["id", "shard", "part", "frame", "first", "n_tokens"],
                )
        if writer:
            if waiting:
                writer.write_frame(b"".join(waiting))
            writer.close()

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = INDEX_SCHEMA.format(kind=source.schema["id"].dataType.simpleString())
    ordered = source.repartitionByRange("id").sortWithinPartitions("id")
    index = write_and_read(ordered.mapInArrow(write, schema), run_folder(spark, "token_index"))
    # Ids before a frame, from the totals of frames; those before a document follow.
    frames = index.groupBy("part", "frame").agg(F.sum("n_tokens").alias("n"))
    shards = frames.groupBy("part").agg(F.sum("n").alias("n"))
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("part", F.coalesce(F.sum("n").over(before("part")), F.lit(0)).alias("shard_start"))
    frames = frames.withColumn("frame_start", F.coalesce(F.sum("n").over(before("part", "frame")), F.lit(0))).drop("n")
    return index.join(frames.join(shards, "part"), ["part", "frame"]).select(
        "id", "shard", "part", "frame", "first", "n_tokens",
        (F.col("shard_start") + F.col("frame_start") + F.col("first")).alias("start"),
    )


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """``index`` (or any rows of it) with each document's ``ids``, read back
    from the files as little-endian 32-bit integers in a binary column. Only
    frames that hold a requested document are unpacked."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE_ROWS):
                batch, ids = whole.slice(at, SLICE_ROWS), []
                columns = (batch.column(c).to_pylist() for c in ("shard", "frame", "first", "n_tokens"))
                for shard, frame, first, n in zip(*columns):
                    if shard != name:
                        name, reader = shard, ShardReader(folder, shard)
                    ids.append(reader.frame(frame)[first : first + n].tobytes() if n else b"")
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(ids, pa.binary())], names=[*batch.schema.names, "ids"]
                )

    rows = index.sortWithinPartitions("shard", "frame", "first")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(read, f"{fields}, ids binary")
