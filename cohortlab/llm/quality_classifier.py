"""Quality classifier by co-training on two views of a document.

One logistic model sees measures of the text, the other the document's
metadata. Both start from the labelled documents. In each round either model
labels the unlabelled documents it is surest of, in the proportions of the
labels, and the other one learns from them. Finally the log-odds of both are
weighed against each other on labelled documents that neither has seen.

Labels are learnt from at most about ``LABELLED_ROWS`` documents. The unlabelled
ones all take part and stay in Spark: a histogram of their log-odds shows where
the surest begin, and tasks sum what they add to each step of a fit. Which model
labels a document follows from the models alone, so nothing is stored per round.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.texts import map_texts, utf8
from cohortlab.sources.workspace import run_folder, write_and_read

#: About so many labelled documents are drawn to fit on, by a hash of their id.
LABELLED_ROWS = 20_000
#: In each round a model labels this share of the unlabelled documents, which
#: then weigh as much as the same share of the labelled ones.
ROUNDS, ADOPTED_SHARE = 5, 0.05
#: Log-odds end here; the histogram has so many steps per unit.
MOST_ODDS, ODDS_STEPS = 15, 100
#: Values of the metadata columns share this many weights per column.
VALUE_SLOTS = 64

_CLASS = np.zeros(256, np.int64)  # 0: other bytes
for _i, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\v\f", b".,;:'\"()-", b"#*$%&|<>@{}[]_=+~^/\\", b"!?")):
    _CLASS[list(_chars)] = _i + 1
_CLASS[128:] = 1  # letters of other alphabets, for the most part


def text_measures(text: bytes) -> list[float]:
    """Length, kinds of characters, repetition and line structure of a text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line]
    kinds = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=8) / max(len(text), 1)
    n = max(len(words), 1)
    return [
        np.log1p(len(words)), len(text) / n, *kinds[1:].tolist(),
        len(set(words)) / n, len(set(lines)) / max(len(lines), 1), np.log1p(len(text) / max(len(lines), 1)),
        float(len(words) < 20), float(len(words) < 50),
    ]


class LogisticView:
    """Ridge-penalised logistic regression on standardised columns."""

    weights: np.ndarray

    def __init__(self, mean: np.ndarray, scale: np.ndarray):
        self.mean, self.scale = mean, scale + 1e-6

    def fit(self, X: np.ndarray, y: np.ndarray, more: Callable[[LogisticView], np.ndarray] | None = None,
            penalty: float = 1.0, steps: int = 25, near: float = 1e-6) -> LogisticView:
        """A new view with these columns, fitted by Newton steps. They start from
        zero, as they may run away from the weights of an earlier fit that new
        labels contradict. ``more`` gives what documents elsewhere add to the
        ``slopes`` of a step."""
        new = LogisticView(self.mean, self.scale - 1e-6)
        n = X.shape[1] + 1
        new.weights = np.zeros(n)
        ridge = np.full(n, penalty)
        ridge[-1] = 1e-3
        for _ in range(steps):
            total = new.slopes(X, y, np.ones(len(y)))
            if more:
                total = total + more(new)
            gradient, hessian = total[:n], total[n:].reshape(n, n)
            step = np.linalg.solve(hessian + np.diag(ridge), gradient + ridge * new.weights)
            new.weights = new.weights - step
            if np.abs(step).max() < near:
                break
        return new

    def slopes(self, X: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Gradient and Hessian of the weighted loss, one after the other."""
        Z = self._columns(X)
        p = 1 / (1 + np.exp(-np.clip(Z @ self.weights, -30, 30)))
        return np.concatenate([Z.T @ (weight * (p - y)), ((Z * (weight * p * (1 - p))[:, None]).T @ Z).ravel()])

    def _columns(self, X: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((X - self.mean) / self.scale, -8, 8), np.ones(len(X))])

    def log_odds(self, X: np.ndarray) -> np.ndarray:
        return np.clip(self._columns(X) @ self.weights, -MOST_ODDS, MOST_ODDS)


def document_views(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    """The text view and the metadata view: one column per slot of each metadata
    column, and the stated length."""
    n = rows.num_rows
    text, values = (np.asarray(pc.list_flatten(rows[name])).reshape(n, -1) for name in ("text_view", "values"))
    metadata = np.zeros((n, values.shape[1] * VALUE_SLOTS + 1))
    for c in range(values.shape[1]):
        metadata[np.arange(n), c * VALUE_SLOTS + values[:, c]] = 1
    metadata[:, -1] = np.asarray(rows["size"])
    return [text, metadata]


def sum_over(docs: DataFrame, fn: Callable[[list[np.ndarray]], np.ndarray], size: int) -> np.ndarray:
    """Sum of the arrays of length ``size`` that ``fn`` makes of the views of all documents."""

    def add(batches):
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += fn(document_views(batch))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(total[place])], names=["place", "part"])

    parts = docs.mapInArrow(add, "place int, part double").groupBy("place").agg(F.sum("part").alias("part")).toArrow()
    total = np.zeros(size)
    total[parts["place"].to_numpy()] = parts["part"].to_numpy()
    return total


@dataclass
class Lesson:
    """What a model taught the other one: documents with log-odds up to ``low``
    are bad and those from ``high`` on good, with these weights."""

    teacher: int
    view: LogisticView
    low: float
    high: float
    weights: tuple[float, float]


def taught(views: list[np.ndarray], lessons: list[Lesson], pupil: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which documents no lesson has used, and the labels and weights that they
    have for ``pupil``. The first lesson that is sure of a document uses it."""
    n = len(views[0])
    free, labels, weights = np.ones(n, bool), np.zeros(n), np.zeros(n)
    for lesson in lessons:
        odds = lesson.view.log_odds(views[lesson.teacher])
        for label, sure in enumerate((odds < lesson.low, odds >= lesson.high)):
            sure = sure & free
            free &= ~sure
            if lesson.teacher != pupil:
                labels[sure], weights[sure] = label, lesson.weights[label]
    return free, labels, weights


def surest(counts: np.ndarray, wanted: float) -> tuple[int, float]:
    """How many leading steps of a histogram hold ``wanted`` documents, and how
    many documents these are."""
    total = np.cumsum(counts)
    steps = min(int(np.searchsorted(total, wanted)) + 1, len(counts)) if wanted >= 1 else 0
    return steps, float(total[steps - 1]) if steps else 0.0


def teach(pool: DataFrame, lessons: list[Lesson], teacher: int, view: LogisticView, good: float, n_labelled: int) -> Lesson | None:
    """The next lesson of a model, or none if too few documents are left. Only
    documents with log-odds beyond 1 on either side are sure."""
    side = (MOST_ODDS - 1) * ODDS_STEPS
    size = 2 * MOST_ODDS * ODDS_STEPS + 1

    def histogram(views: list[np.ndarray]) -> np.ndarray:
        free = taught(views, lessons)[0]
        odds = view.log_odds(views[teacher])[free]
        steps = np.floor((odds + MOST_ODDS) * ODDS_STEPS).astype(int)
        return np.concatenate([np.bincount(steps, minlength=size), [len(free)]])

    *counts, n_pool = sum_over(pool, histogram, size + 1)
    wanted = n_pool * ADOPTED_SHARE
    if wanted < 1 or sum(counts) < 2 * wanted:
        return None
    low, n_bad = surest(np.array(counts[:side]), wanted * (1 - good))
    high, n_good = surest(np.array(counts[::-1][: side + 1]), wanted * good)
    share = n_labelled * ADOPTED_SHARE
    weights = min(1.0, share * (1 - good) / max(n_bad, 1)), min(1.0, share * good / max(n_good, 1))
    return Lesson(teacher, view, low / ODDS_STEPS - MOST_ODDS if low else -np.inf,
                  (size - high) / ODDS_STEPS - MOST_ODDS if high else np.inf, weights)


def co_train(labelled: list[np.ndarray], y: np.ndarray, pool: DataFrame) -> Callable[[list[np.ndarray]], np.ndarray]:
    """Fits both views and returns the function that scores documents from them.
    ``pool`` holds the measures of all unlabelled documents."""
    if len(np.unique(y)) < 2:
        constant = float(y[0]) if len(y) else 0.5
        return lambda views: np.full(len(views[0]), constant)
    held = np.arange(len(y)) % 4 == 3  # weighs the views at the end
    if len(np.unique(y[held])) < 2 or len(np.unique(y[~held])) < 2:
        held = np.zeros(len(y), bool)
    own, labels = [X[~held] for X in labelled], y[~held]
    learnt = [LogisticView(X.mean(0), X.std(0)).fit(X, labels) for X in own]
    lessons: list[Lesson] = []
    for _ in range(ROUNDS):
        for teacher, pupil in ((0, 1), (1, 0)):
            lesson = teach(pool, lessons, teacher, learnt[teacher], y.mean(), len(labels))
            if lesson is None:
                break
            lessons.append(lesson)

            def more(view: LogisticView) -> np.ndarray:
                def slopes(views: list[np.ndarray]) -> np.ndarray:
                    _, given, weights = taught(views, lessons, pupil)
                    used = weights > 0
                    return view.slopes(views[pupil][used], given[used], weights[used])

                n = len(view.weights)
                return sum_over(pool, slopes, n + n * n)

            learnt[pupil] = learnt[pupil].fit(own[pupil], labels, more, steps=10, near=0.02)
    odds_of = lambda views: np.column_stack([view.log_odds(X) for view, X in zip(learnt, views)])
    judge = held if held.any() else np.ones(len(y), bool)
    odds = odds_of([X[judge] for X in labelled])
    joint = LogisticView(odds.mean(0), odds.std(0)).fit(odds, y[judge])
    return lambda views: 1 / (1 + np.exp(-joint.log_odds(odds_of(views))))


def classify_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    metadata: tuple[str, ...] = ("lang", "source"), size_col: str = "n_chars", threshold: float = 0.5,
) -> DataFrame:
    """``id_col, score, kept`` per document: the probability of good quality,
    and whether it reaches ``threshold``.

    ``labels`` gives 0 or 1 for some identifiers; null labels are left out.
    Null texts count as empty and null metadata as a value of its own. Repeated
    rows score alike, an empty table gives an empty result, and other columns
    are ignored. Without labels of both kinds all scores are equal.
    """
    def make():
        def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = utf8(batch.column(0))
            rows = [text_measures(t) for t in texts]
            slots = [
                [xxhash.xxh32_intdigest(repr(v)) % VALUE_SLOTS for v in batch.column(c + 3).to_pylist()]
                for c in range(len(metadata))
            ]
            sizes = [float(np.log1p(max(n or 0, 0))) for n in batch.column(2).to_pylist()]
            return pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(rows, pa.list_(pa.float64())), pa.array(list(map(list, zip(*slots))) if slots else [[]] * len(rows), pa.list_(pa.int32())), pa.array(sizes, pa.float64())],
                names=["id", "text_view", "values", "size"],
            )

        return measure

    source = docs.select(
        F.col(text_col).cast("string").alias("_text"), F.col(id_col).alias("id"), F.col(size_col).cast("long").alias("_size"),
        *(F.col(c).cast("string").alias(f"_{i}") for i, c in enumerate(metadata)),
    )
    kind = source.schema["id"].dataType.simpleString()
    measured = write_and_read(
        map_texts(source, make, f"id {kind}, text_view array<double>, values array<int>, size double"),
        run_folder(docs.sparkSession, "quality_views"),
    )
    known = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("y"))

    labelled = measured.join(known, "id")
    share = min(1.0, LABELLED_ROWS / max(labelled.count(), 1))
    drawn = labelled.filter(F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = drawn.orderBy(F.xxhash64("id")).toArrow()
    if len(sample):
        pool = write_and_read(measured.join(known, "id", "left_anti"), run_folder(docs.sparkSession, "quality_pool"))
        score = co_train(document_views(sample), sample["y"].to_numpy().astype(float), pool)
    else:
        score = lambda views: np.full(len(views[0]), 0.5)

    def judge(batches):
        for batch in batches:
            if batch.num_rows:
                scores = score(document_views(batch))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=[id_col, "score"])

    return measured.mapInArrow(judge, f"`{id_col}` {kind}, score double").withColumn("kept", F.col("score") >= threshold)
