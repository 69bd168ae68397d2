"""What the operators share: word and line definitions, and passing text
columns through Python in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Words are runs of anything but ASCII white space, which is also what
#: ``bytes.split()`` returns.
WORD_PATTERN = "[^ \\t-\\r]+"

#: Rows handed to Python at once; documents are long, so batches stay small.
SLICE_ROWS = 512


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def n_words(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def map_texts(
    df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str
) -> DataFrame:
    """Rows of ``df`` through a function of record batches. ``make`` runs once
    per task, on the executor, and returns that function."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                yield fn(batch.slice(start, SLICE_ROWS))

    return df.mapInArrow(run, schema)


def map_rows(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that ``fn`` makes of each partition of ``df``, one by one."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = fn(batches)
        while some := list(islice(rows, SLICE_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8, nulls as empty texts."""
    return [b"" if t is None else t for t in column.cast(pa.binary()).to_pylist()]


#: Most rows of a narrow table that a join by identifier sends to every executor.
BROADCAST_ROWS = 1_000_000


def join_narrow(docs: DataFrame, narrow: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """``docs`` joined with a stored table of few bytes per row. While that
    table is small the texts stay where they are; beyond, both sides are
    shuffled."""
    small = narrow.count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(narrow) if small else narrow.hint("merge"), on, how)


def whole_groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Batches sorted by their first ``n_keys`` integer columns, regrouped so
    that no group is cut: tables with the row numbers where groups begin, and
    the number of rows at the end."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(n_keys)])
        changes = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        cut = int(changes[-1]) if len(changes) else 0
        if cut or (last is not None and (keys[0] != last).any()):
            done = pa.Table.from_batches([*waiting, batch.slice(0, cut)] if cut else waiting)
            yield done, _group_bounds(done, n_keys)
            waiting = []
        waiting.append(batch.slice(cut))
        last = keys[-1]
    if waiting:
        done = pa.Table.from_batches(waiting)
        yield done, _group_bounds(done, n_keys)


def _group_bounds(table: pa.Table, n_keys: int) -> np.ndarray:
    keys = np.column_stack([table.column(i).to_numpy() for i in range(n_keys)])
    return np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, [len(keys)]])
