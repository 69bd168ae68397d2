"""Toxicity of documents from two Kneser-Ney word models.

One model is counted on documents labelled toxic, one on ordinary ones. Each
gives a word the discounted share of its documents that contain the word, plus
a backoff share: how many different words of that class begin with the same
letters. A word neither has met and whose beginning is common to both says
nothing, while an unseen form of a known insult is still recognised.

A toxic text is taken for ordinary language with words mixed in that are far
more frequent in toxic documents. A text is scored by how much more likely that
mixture makes it than ordinary language alone, as a mean over all its words, so
long texts do not drift towards either class. Smaller differences between the
classes, such as their shares of each language, do not count. A logistic curve
fitted on labelled documents outside the counts turns the mean into a score.

The table of counted words stays in Spark and grows with the input. Tasks get
the most frequent words and a filter of the others whose counts matter; words
that pass the filter are looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.texts import map_texts
from cohortlab.sources.workspace import run_folder, write_and_read

#: The backoff weighs as much as so many documents, its shared part as so many words.
DISCOUNT, BACKOFF_DOCS, SHARED_TYPES = 0.75, 5.0, 2.0
STEM_CHARS = 4
#: Share of toxic words in the mixture, and how many times as frequent in toxic
#: documents a word must be to belong to them.
MIXED_IN, TOXIC_FROM = 0.03, 3.0
#: Ordinary words added to every text, so that one word does not decide a short one.
ADDED_WORDS = 20
STEM_SLOTS = 1 << 18
#: Most words whose weights every task gets, and bits of the filter of the others.
FREQUENT_WORDS, FILTER_BITS = 1 << 16, 1 << 24
#: Words a task remembers or counts before it passes its counts on.
TASK_WORDS = 150_000
PUNCTUATION = ".,;:!?\"'()[]{}*#$%&|<>-_~`…“”‘’«»"


def word_keys(word: str) -> tuple[int, int]:
    """Hash of a word without punctuation, and the slot of its first letters."""
    word = word.strip(PUNCTUATION)
    stem = xxhash.xxh32_intdigest(word[:STEM_CHARS].encode()) & (STEM_SLOTS - 1)
    return xxhash.xxh64_intdigest(word.encode()) >> 1, stem


@dataclass
class ToxicityModel:
    stem_words: np.ndarray  # per slot: distinct words of ordinary and toxic documents
    docs: np.ndarray  # ordinary and toxic documents
    gains: DataFrame | None = None  # (word, gain): what its counts add to the weight of a word
    frequent: dict[int, float] = field(default_factory=dict)  # gains of the most frequent words
    others: np.ndarray = field(default_factory=lambda: np.zeros(FILTER_BITS // 64, np.int64))  # filter of the words in ``gains``
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self) -> None:
        types = np.maximum(self.stem_words.sum(0), 1)
        share = types / types.sum()
        found = self.stem_words.sum(1, keepdims=True) + SHARED_TYPES
        #: 1 for both classes where a beginning is as common in one as in the other.
        even = (self.stem_words / share + SHARED_TYPES) / found
        self.backoff = even * BACKOFF_DOCS / max(self.docs.sum(), 1)
        self.unseen = self.weights(self.backoff)

    @staticmethod
    def weights(share: np.ndarray) -> np.ndarray:
        """Log-likelihood of words in the mixture against ordinary language."""
        return np.log1p(MIXED_IN * np.maximum(share[:, 1] / share[:, 0] - TOXIC_FROM, 0.0))

    def gain(self, stem: np.ndarray, word_docs: np.ndarray) -> np.ndarray:
        """What their counts add to the weights of words, which without counts
        have those of their beginnings."""
        seen = np.maximum(word_docs - DISCOUNT, 0) / np.maximum(self.docs, 1)
        return self.weights(self.backoff[stem] + seen) - self.unseen[stem]

    def score(self, means: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * means + self.offset, -30, 30)))


class _Weights(dict):
    """Weights of words as far as a task knows them, and the words to look up."""

    def __init__(self, unseen: np.ndarray, frequent: dict[int, float], others: np.ndarray):
        self.unseen, self.frequent, self.others = unseen, frequent, others
        self.open: dict[str, int] = {}

    def __missing__(self, word: str) -> float:
        key, stem = word_keys(word)
        gain = self.frequent.get(key)
        if gain is None:
            gain, bit = 0.0, key & (FILTER_BITS - 1)
            if int(self.others[bit >> 6]) >> (bit & 63) & 1:
                self.open[word] = key
        self[word] = weight = float(self.unseen[stem]) + gain
        return weight

    def measure(self, text: str | None) -> tuple[float, int, list[dict[str, int]]]:
        """Sum of the known weights, number of words, and words to look up."""
        if len(self) > TASK_WORDS:
            self.clear(), self.open.clear()
        words = (text or "").lower().split()
        total = sum(map(self.__getitem__, words))
        asked = self.open.keys() & words
        times = Counter(w for w in words if w in asked) if asked else {}
        return total, len(words), [{"word": self.open[w], "times": n} for w, n in times.items()]


def _count_words(labelled: DataFrame) -> DataFrame:
    """``(word, stem, ordinary, toxic)``: documents of each class with the word."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: dict[str, tuple[int, int]] = {}
        counts = Counter(), Counter()

        def flush() -> pa.RecordBatch:
            found = list(counts[0].keys() | counts[1].keys())
            batch = pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in found], pa.int64()), pa.array([s for _, s in found], pa.int32()),
                 *(pa.array([c[k] for k in found], pa.int64()) for c in counts)],
                names=["word", "stem", "ordinary", "toxic"],
            )
            counts[0].clear(), counts[1].clear()
            return batch

        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                words = set((text.as_py() or "").lower().split())
                if len(keys) > TASK_WORDS:
                    keys.clear()
                keys.update((w, word_keys(w)) for w in words if w not in keys)
                counts[toxic].update({keys[w] for w in words})
                if len(counts[0]) + len(counts[1]) > TASK_WORDS:
                    yield flush()
        yield flush()

    partial = labelled.mapInArrow(count_batches, "word long, stem int, ordinary long, toxic long")
    return partial.groupBy("word", "stem").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def word_means(docs: DataFrame, model: ToxicityModel, columns: list[str], text_col: str = "text") -> DataFrame:
    """``columns`` of every row with ``mean``, the weight of a hundred of its words."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.unseen, model.frequent, model.others))
    asked_type = pa.list_(pa.struct([("word", pa.int64()), ("times", pa.int64())]))

    def make():
        weights = _Weights(*shared.value)
        rows = count(TaskContext.get().partitionId() << 33)

        def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [weights.measure(t) for t in batch.column(0).to_pylist()]
            totals, sizes, asked = zip(*found) if found else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(list(islice(rows, len(found))), pa.int64()), pa.array(totals, pa.float64()),
                 pa.array(sizes, pa.int64()), pa.array(asked, asked_type)],
                names=[*batch.schema.names[1:], "_row", "_total", "_words", "_asked"],
            )

        return measure

    source = docs.select(F.col(text_col).cast("string").alias("_text"), *columns)
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema[1:])
    measured = write_and_read(
        map_texts(source, make, f"{fields}_row long, _total double, _words long, _asked array<struct<word: long, times: long>>"),
        f"{run_folder(spark, 'toxicity')}/measured",
    )
    asked = measured.select("_row", F.inline("_asked"))
    gained = asked.join(model.gains, "word").groupBy("_row").agg(F.sum(F.col("times") * F.col("gain")).alias("_gained"))
    total = F.col("_total") + F.coalesce("_gained", F.lit(0.0))
    return measured.join(gained, "_row", "left").select(*columns, (100 * total / (F.col("_words") + ADDED_WORDS)).alias("mean"))


def _add_words(model: ToxicityModel, words: DataFrame, folder: str) -> None:
    """Gives ``model`` the gains of all counted words."""
    stems, docs = model.stem_words, model.docs

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(stems, docs)
        for batch in batches:
            word, stem, ordinary, toxic = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            gain = own.gain(stem, np.column_stack([ordinary, toxic]))
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(ordinary + toxic), pa.array(gain)], names=["word", "docs", "gain"])

    counted = write_and_read(words.mapInArrow(gains, "word long, docs long, gain double"), f"{folder}/gains")
    # Eighths of a power of two part the words by frequency into few classes.
    level = F.floor(8 * F.log2("docs"))
    least, taken = None, 0
    for row in sorted(counted.groupBy(level.alias("level")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > FREQUENT_WORDS:
            break
        least = row["level"]
    frequent = F.lit(False) if least is None else level >= least
    top = counted.filter(frequent).select("word", "gain").toArrow()
    model.frequent = dict(zip(top["word"].to_pylist(), top["gain"].to_pylist()))
    # Words that weigh the same without their counts need no look-up.
    model.gains = counted.filter(~frequent & (F.col("gain") != 0)).select("word", "gain")
    bit = F.col("word").bitwiseAND(FILTER_BITS - 1)
    bits = model.gains.groupBy(F.shiftright(bit, 6).alias("place")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))).alias("bits")
    ).toArrow()
    model.others[bits["place"].to_numpy()] = bits["bits"].to_numpy()


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", calibrate: str = "calibrate") -> ToxicityModel:
    """Counts both models on the rows of ``labelled`` whose ``calibrate`` is
    false and fits the curve on the others. Rows without a label are left out."""
    spark = labelled.sparkSession
    folder = run_folder(spark, "toxicity")
    rows = labelled.filter(F.col(label_col).isNotNull()).select(
        F.col(text_col).cast("string").alias("text"), (F.col(label_col) > 0).cast("int").alias("toxic"), F.col(calibrate).alias("calibrate")
    )
    counted = rows.filter("NOT calibrate")
    words = write_and_read(_count_words(counted.select("text", "toxic")), f"{folder}/words")
    by_stem = words.groupBy("stem").agg(F.count_if(F.col("ordinary") > 0).alias("ordinary"), F.count_if(F.col("toxic") > 0).alias("toxic")).toArrow().to_pandas()
    sizes = dict(counted.groupBy("toxic").count().collect())
    stem_words = np.zeros((STEM_SLOTS, 2))
    stem_words[by_stem["stem"]] = by_stem[["ordinary", "toxic"]]
    model = ToxicityModel(stem_words, np.array([sizes.get(0, 0), sizes.get(1, 0)], float))
    _add_words(model, words, folder)
    # Hundredths of the mean are enough for the curve and keep what comes back small.
    held = word_means(rows.filter("calibrate"), model, ["toxic"]).groupBy(
        F.round("mean", 2).alias("mean"), "toxic"
    ).count().toArrow().to_pandas()
    model.slope, model.offset = fit_curve(*(held[c].to_numpy(float) for c in ("mean", "toxic", "count")))
    return model


def fit_curve(x: np.ndarray, y: np.ndarray, n: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve through ``n`` outcomes ``y`` at ``x``,
    by Newton steps. A weak pull keeps the slope finite where classes part
    cleanly and near 3 where there is nothing to learn from."""
    w, pull = np.array([3.0, -6.0]), np.array([0.05, 0.005])
    X = np.column_stack([x, np.ones_like(x)])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(X @ w, -30, 30)))
        gradient = X.T @ (n * (p - y)) + pull * (w - [3.0, -6.0])
        hessian = (X * (n * p * (1 - p))[:, None]).T @ X + np.diag(pull)
        step = np.linalg.solve(hessian, gradient)
        w = w - step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
    return float(w[0]), float(w[1])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3
) -> DataFrame:
    """``id_col, score, predicted`` per document; ``predicted`` is 1 from
    ``threshold`` on. Null and empty texts get the score of a text without
    toxic words. Repeated rows score alike, an empty table gives an empty
    result, and other columns are ignored."""
    means = word_means(docs, model, [id_col], text_col)
    score = 1 / (1 + F.exp(-(F.lit(model.slope) * F.col("mean") + F.lit(model.offset))))
    return means.select(id_col, score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
