"""Byte-pair encoding and decoding with a segment tree over pair ranks.

The leaves of the tree hold the merge ranks of a word's adjacent pairs, each
with its position, and every inner node the least of its children. The root is
therefore the leftmost pair of lowest rank. A merge changes at most three
leaves and costs time logarithmic in the word's length, so a text without any
space is encoded about as fast as one with many.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.texts import map_texts

#: Splits a text into words before merging, as byte-level BPE files ask for.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_WHITE = " \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A space that begins no word.
LOOSE_SPACE = re.compile(f" (?:[{_WHITE}]|\\Z)")
_WORD_SPACE = re.compile(f" (?=[^{_WHITE}])")

#: Pieces and words remembered per Python worker (workers serve many tasks and
#: share an executor's memory), and the longest ones worth remembering.
CACHE_PIECES, CACHE_CHARS = 200_000, 64

_NO_PAIR = 1 << 62


def space_pieces(text: str) -> list[str]:
    """``text`` cut at every space that begins a word.

    Words never reach across such a space, so pieces can be encoded one by one
    (each but the first with its space put back).
    """
    if LOOSE_SPACE.search(text) is None:
        return text.split(" ")
    return _WORD_SPACE.split(text)


def byte_symbols() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies:
    printable Latin-1 characters for themselves, 256 and up for the others."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Memory(dict):
    """Remembers what ``make`` returns for short keys, up to a fixed number."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make = make

    def __missing__(self, key: str) -> bytes:
        made = self.make(key)
        if len(self) < CACHE_PIECES and len(key) <= CACHE_CHARS:
            self[key] = made
        return made


class PieceEncoder:
    """Texts to token ids, as little-endian 32-bit integers, and back."""

    def __init__(self, tokenizer_file: str):
        self.word_ids = _Memory(self._merge_word)
        self.piece_ids = _Memory(lambda piece: self._pack(" " + piece))
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        symbols = byte_symbols()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = [b""] * (max(*vocabulary.values(), *self.added.values()) + 1)
        for token, number in vocabulary.items():
            self.token_bytes[number] = bytes(symbols[c] for c in token)
        for token, number in self.added.items():
            self.token_bytes[number] = token.encode()
        self.byte_ids = [0] * 256
        for char, byte in symbols.items():
            self.byte_ids[byte] = vocabulary[char]
        self.pairs, self.merged = {}, []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.pairs[vocabulary[left] << 32 | vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        if self.added_pattern is None or self.added_pattern.search(text) is None:
            return self._encode_plain(text)
        parts = self.added_pattern.split(text)
        return b"".join(
            self.added[part].to_bytes(4, "little") if i % 2 else self._encode_plain(part)
            for i, part in enumerate(parts)
        )

    def _encode_plain(self, text: str) -> bytes:
        pieces = space_pieces(text)
        return self._pack(pieces[0]) + b"".join(map(self.piece_ids.__getitem__, pieces[1:]))

    def _pack(self, piece: str) -> bytes:
        return b"".join(map(self.word_ids.__getitem__, WORDS.findall(piece)))

    def _merge_word(self, word: str) -> bytes:
        ids = self.merge([self.byte_ids[b] for b in word.encode()])
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def merge(self, symbols: list[int]) -> list[int]:
        """Merges adjacent symbols by rank until no pair is left to merge."""
        n = len(symbols)
        if n < 2:
            return symbols
        ranks = self.pairs.get
        leaves = 1 << (n - 2).bit_length()
        tree = [_NO_PAIR] * (2 * leaves)
        for i in range(n - 1):
            rank = ranks(symbols[i] << 32 | symbols[i + 1])
            if rank is not None:
                tree[leaves + i] = rank << 32 | i
        for node in range(leaves - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))

        def put(i: int, value: int) -> None:
            node = leaves + i
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                least = value if value < other else other
                if tree[node] == least:
                    return
                tree[node] = value = least

        while tree[1] != _NO_PAIR:
            rank, i = tree[1] >> 32, tree[1] & 0xFFFFFFFF
            gone = following[i]
            after = following[gone]
            symbols[i], symbols[gone], following[i] = self.merged[rank], -1, after
            if gone < n - 1:
                put(gone, _NO_PAIR)
            rank = None
            if after < n:
                previous[after] = i
                rank = ranks(symbols[i] << 32 | symbols[after])
            put(i, _NO_PAIR if rank is None else rank << 32 | i)
            before = previous[i]
            if before >= 0:
                rank = ranks(symbols[before] << 32 | symbols[i])
                put(before, _NO_PAIR if rank is None else rank << 32 | before)
        return [s for s in symbols if s >= 0]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@functools.cache
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder per Python worker, so that tasks share its pieces."""
    return PieceEncoder(tokenizer_file)


def encode_texts(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, ids, decoded`` per document: token ids (array of int) and the
    text decoded from them.

    Null and empty texts have no ids and decode to an empty text; rows that
    repeat stay apart; an empty table gives an empty result; other columns are
    ignored. ``tokenizer_file`` must be readable on every executor.
    """

    def make():
        encoder = piece_encoder(tokenizer_file)

        def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = [np.frombuffer(encoder.encode(t or ""), "<u4") for t in batch.column(1).to_pylist()]
            decoded = [encoder.decode(i.tolist()) for i in ids]
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            flat = np.concatenate(ids).astype(np.int32) if ids else np.array([], np.int32)
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), pa.array(decoded, pa.string())],
                names=[id_col, "ids", "decoded"],
            )

        return encode

    source = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    kind = source.schema[0].dataType.simpleString()
    return map_texts(source, make, f"`{id_col}` {kind}, ids array<int>, decoded string")
