"""Nearest neighbours of a set of query vectors by largest inner product.

Queries and candidates are dealt into blocks, and every block of queries meets
every block of candidates in one tile. A tile first multiplies vectors rounded
to eight bits, which bounds each true product from both sides. Only pairs that
could be among the nearest by their upper bound are multiplied again in double
precision and offered to the heap of their query. The heaps of the tiles are
merged into the final ranks, so no neighbour is ever missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.texts import map_rows

#: Queries of one tile, and vectors multiplied at once.
BLOCK_QUERIES, SLICE_ROWS = 16_384, 1_024
#: Pairs multiplied again at once.
EXACT_PAIRS = 32_768


class Rounded:
    """Vectors as eight-bit numbers, with what is needed to bound their products."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.step = np.maximum(np.abs(rows).max(1) / 127, np.finfo(float).tiny)
        self.small = np.rint(rows / self.step[:, None]).astype(np.int8)
        near = self.small * self.step[:, None]
        self.size, self.error = np.linalg.norm(near, axis=1), np.linalg.norm(rows - near, axis=1)
        self.whole = self.size + self.error


def product_bounds(queries: Rounded, others: Rounded) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible product of each query (rows) and other vector."""
    # Products of eight-bit numbers are whole, so floats hold them exactly while their sum stays below 2**24.
    kind = np.float32 if queries.small.shape[1] * 127**2 < 1 << 24 else np.float64
    tile = (queries.small.astype(kind) @ others.small.astype(kind).T) * queries.step[:, None] * others.step
    margin = np.outer(queries.whole, others.error) + np.outer(queries.error, others.size)
    margin += 1e-12 * np.outer(queries.whole, others.whole)  # for the rounding of these very steps
    return tile - margin, tile + margin


def _offer(heap: list[tuple[float, int]], score: float, vec_id: int, k: int) -> None:
    if len(heap) < k:
        heappush(heap, (score, -vec_id))
    elif (score, -vec_id) > heap[0]:
        heapreplace(heap, (score, -vec_id))


def search_slice(queries: Rounded, heaps: list[list], others: Rounded, k: int) -> None:
    """Offers each query's heap all vectors that could be among its ``k`` nearest."""
    least, most = product_bounds(queries, others)
    own = queries.ids[:, None] == others.ids
    least[own] = -np.inf
    floor = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if len(others.ids) > k:
        floor = np.maximum(floor, np.partition(least, -k, axis=1)[:, -k])
    # Bounds that overflowed are not below the floor either, so such pairs are multiplied too.
    rows, columns = np.nonzero(~(most < floor[:, None]) & ~own)
    for start in range(0, len(rows), EXACT_PAIRS):
        q, c = rows[start : start + EXACT_PAIRS], columns[start : start + EXACT_PAIRS]
        scores = (queries.rows[q] * others.rows[c]).sum(1)
        for i, score, vec_id in zip(q.tolist(), scores.tolist(), others.ids[c].tolist()):
            _offer(heaps[i], score, vec_id, k)


def _slices(batch: pa.RecordBatch, width: int) -> Iterator[Rounded]:
    """Columns ``id`` and ``vector`` of a batch; shorter vectors are filled up with zeros."""
    for start in range(0, batch.num_rows, SLICE_ROWS):
        some = batch.slice(start, SLICE_ROWS)
        vectors = some["vector"]
        rows = np.zeros((len(vectors), width))
        rows[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
        yield Rounded(some["id"].to_numpy(), rows)


def _search_tiles(width: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """The nearest vectors of each query of a partition's tile; queries come first."""
        queries: list[tuple[Rounded, list[list]]] = []
        for batch in batches:
            first = int(np.count_nonzero(batch["is_query"].to_numpy(zero_copy_only=False)))
            queries += [(part, [[] for _ in part.ids]) for part in _slices(batch.slice(0, first), width)]
            for others in _slices(batch.slice(first), width):
                for part, heaps in queries:
                    search_slice(part, heaps, others, k)
        for part, heaps in queries:
            for query_id, heap in zip(part.ids.tolist(), heaps):
                yield from ((query_id, -vec_id, score) for score, vec_id in heap)

    return search


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner
    product with each query, nearest first, equal ones by smaller identifier.

    ``queries`` has the columns of ``vectors``. A vector is no neighbour of a query
    with its own identifier; identifiers must be integers, and unique. Vectors
    that are null, zero or hold a null or a number that is not finite take no
    part, nor do rows without an identifier; shorter vectors are filled up with
    zeros. With fewer than ``k`` others all are returned, with none there is no
    row. Other columns are ignored.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).filter(
            F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))

    asked, others = usable(queries), usable(vectors)
    n_asked = asked.count()
    n, width = others.unionByName(asked).agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    blocks = max(1, math.ceil(n_asked / block_queries))
    # Candidates pass through a tile in slices, so their blocks only share out the work.
    stripes = max(1, min(math.ceil(vectors.sparkSession.sparkContext.defaultParallelism / blocks), math.ceil(n / SLICE_ROWS)))
    own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    tiles = asked.select("*", own(blocks).alias("block"), every(stripes).alias("stripe"), F.lit(True).alias("is_query")).unionByName(
        others.select("*", every(blocks).alias("block"), own(stripes).alias("stripe"), F.lit(False).alias("is_query")))
    tile = (F.col("block") * stripes + F.col("stripe")).cast("int")
    dealt = tiles.repartitionById(blocks * stripes, tile).sortWithinPartitions(F.desc("is_query")).select("id", "vector", "is_query")
    found = map_rows(dealt, _search_tiles(width or 0, k), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
