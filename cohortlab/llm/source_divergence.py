"""How far the sources of each language differ in the words that they use.

One pass over the texts counts the terms of each source and the documents that
hold them. Terms in enough documents of their language stay, without a limit on
their number. Each source then has a smoothed share for every term of its
language, and two sources differ by the triangular discrimination of their
shares.

A source lacks most terms of its language, and all those have the same share.
So two sources are first compared as if they had no terms, then corrected for
the terms that one of them has (grouped by share) and for those that both have.
Shares are whole numbers of billionths and no step rounds otherwise, so results
do not depend on the order of sums.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.texts import SLICE_ROWS, utf8
from cohortlab.sources.workspace import run_folder, write_and_read

#: Bytes of UTF-8 texts with A-Z in lower case. Everything but letters and
#: characters outside ASCII parts terms and becomes a space.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b) in string.ascii_letters else b if b > 127 else 32 for b in range(256))
#: A task passes its counts on when it holds so many, which bounds its memory.
HELD_COUNTS = 500_000
TOP_TERMS = 10


def _count_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, n, docs`` from ``lang, source, text``: how often the
    terms occur and in how many documents. A term may come more than once."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def held() -> pa.RecordBatch:
        columns = [[], [], [], [], []]
        for (lang, source), n in counts.items():
            values = [lang] * len(n), [source] * len(n), n, n.values(), map(docs[lang, source].__getitem__, n)
            for column, more in zip(columns, values):
                column.extend(more)
        kinds = pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["lang", "source", "term", "n", "docs"])

    for whole in batches:
        for at in range(0, whole.num_rows, SLICE_ROWS):
            batch = whole.slice(at, SLICE_ROWS)
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2))):
                terms = text.translate(TERM_BYTES).split()
                counts[lang, source].update(terms)
                docs[lang, source].update(set(terms))
            if sum(map(len, counts.values())) >= HELD_COUNTS:
                yield held()
                counts.clear()
                docs.clear()
    yield held()


def _share(count: str, total: str, vocabulary: str = "vocabulary") -> Column:
    """Smoothed share in billionths; null for a language without terms."""
    whole = f"nullif({total} + 2 * {vocabulary}, 0)"
    return F.expr(f"1 + (CAST({count} + 2 AS DECIMAL(20, 0)) * 1000000000) div {whole}")


def _apart(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})"


def count_terms(docs: DataFrame, folder: str, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """The sources ``(id, lang, source)`` and how often each has each term
    ``(id, lang, term, n)``, for pairs that occur and terms that enough documents hold."""
    named = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    sources = write_and_read(
        named.select("lang", "source").distinct().withColumn("id", F.monotonically_increasing_id()), f"{folder}/sources")
    found = named.mapInArrow(_count_in_task, "lang string, source string, term binary, n long, docs long")
    counts = (
        found.withColumn("term", F.col("term").cast("string"))
        .withColumn("docs", F.sum("docs").over(Window.partitionBy("term", "lang"))).filter(F.col("docs") >= min_docs)
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
    )
    return sources, write_and_read(counts.join(sources, ["lang", "source"]).select("id", "lang", "term", "n"), f"{folder}/counts")


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: every source of a language with
    each other one, the most different first (part ``pair``), and with the terms
    that set it apart from its language most (part ``term``).

    ``docs`` holds ``text``, ``lang`` and ``source``; null counts as empty, and an
    empty language or source is one like others. Other columns are ignored.
    Repeated rows count each. Terms are runs of letters, with A-Z in lower case;
    those in fewer than ``min_docs`` documents of a language do not count. Sources
    without terms differ from others by their smoothed shares alone, and in a
    language without terms by 0. Ties go by name. An empty table gives no rows.
    """
    folder = run_folder(docs.sparkSession, "source_divergence")
    sources, counts = count_terms(docs, folder, min_docs)
    of_lang = write_and_read(counts.groupBy("lang", "term").agg(F.sum("n").alias("n")), f"{folder}/terms")
    size = of_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"))
    total = counts.groupBy("id").agg(F.sum("n").alias("total"))
    groups = write_and_read(
        sources.join(size, "lang", "left").join(total, "id", "left").fillna(0, ["vocabulary", "total"])
        .withColumn("none", _share("0", "total")), f"{folder}/groups")
    shares = write_and_read(
        counts.join(groups.drop("lang"), "id").select("id", "lang", "term", "none", _share("n", "total").alias("p")), f"{folder}/shares")

    a, b = groups.select("lang", "vocabulary", F.struct("id", "none").alias("a")), groups.select("lang", F.struct("id", "none").alias("b"))
    bare = a.join(b, "lang").filter("a.id != b.id").select(
        "a.id", F.col("b.id").alias("other"), F.expr(f"vocabulary * ({_apart('a.none', 'b.none')})").alias("value"))
    alike = shares.groupBy("lang", "id", "none", "p").agg(F.count(F.lit(1)).alias("n"))
    one = alike.join(b, "lang").filter("id != b.id").select(
        "id", F.col("b.id").alias("other"), F.expr(f"n * ({_apart('p', 'b.none')} - {_apart('none', 'b.none')})").alias("value"))
    held = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("id", "none", "p")).alias("held"))  # one per source at most
    both = held.select("held", F.explode("held").alias("a")).select("a", F.explode("held").alias("b")).filter("a.id < b.id").groupBy(
        "a.id", F.col("b.id").alias("other")).agg(F.sum(F.expr(
            f"{_apart('a.p', 'b.p')} - {_apart('a.p', 'b.none')} - {_apart('a.none', 'b.p')} + {_apart('a.none', 'b.none')}"
        )).alias("value"))
    turned = lambda found: found.select(F.col("other").alias("id"), F.col("id").alias("other"), "value")
    sums = bare.unionByName(one).unionByName(turned(one)).unionByName(both).unionByName(turned(both)).groupBy("id", "other").agg(
        F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
    pairs = sums.join(sources.select(F.col("id").alias("other"), F.col("source").alias("item")), "other").select(
        "id", F.lit("pair").alias("part"), "item", "value")

    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("vocabulary").alias("vocabulary"))
    usual = of_lang.join(whole, "lang").select("lang", "term", _share("n", "total").alias("q"))
    telling = shares.join(usual, ["lang", "term"]).filter("p > q").select(
        "id", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_apart("p", "q")).alias("value"))

    first = Window.partitionBy("id").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(first)).unionByName(
        telling.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= top_terms))
    return ranked.join(sources, "id").select("lang", "source", "part", "item", "value", "rank")
