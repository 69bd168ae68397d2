"""Main text of web pages by a conditional random field over their blocks.

A page is a chain of leaf text blocks. Each block belongs to the main text or
not; its features are the tags and names above it and the shape of its text,
and neighbouring blocks influence each other. The weights are fitted on
labelled pages and the best labelling of a page is found by Viterbi's method.
"""

from __future__ import annotations

import functools
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.html_blocks import text_blocks
from cohortlab.llm.html_samples import MARK, labelled_pages
from cohortlab.llm.texts import map_texts

PATHS_KEPT = 50_000


def shape_features(text: str, linked: int) -> tuple[str, ...]:
    """Length, share of links and ending of a block's text."""
    return (
        f"length {min(len(text).bit_length(), 9)}",
        f"links {min(4 * linked // max(len(text), 1), 3)}",
        "sentence" if text[-1] in ".!?…\"'" else "fragment",
        "copyright" if "©" in text else "",
    )


class BlockChain:
    """Weights of features for "main text", and of pairs of neighbouring labels."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = defaultdict(float)
        self.pairs = np.zeros((2, 2))
        self.paths: dict[tuple[str, ...], float] = {}

    def fit(self, pages: list[tuple[list[set[str]], list[int]]], epochs: int = 12, rate: float = 0.3, decay: float = 1e-4) -> BlockChain:
        """Gradient steps on the likelihood of the labels, page by page, with
        step sizes that shrink for features met often."""
        squares: dict[str, float] = defaultdict(lambda: 1e-2)
        pair_squares = np.full((2, 2), 1e-2)
        for _ in range(epochs):
            for features, labels in pages:
                if not labels:
                    continue
                main, pairs = self.marginals(np.array([sum(self.weights[f] for f in fs) for fs in features]))
                for fs, label, p in zip(features, labels, main):
                    for f in fs:
                        slope = p - label + decay * self.weights[f]
                        squares[f] += slope * slope
                        self.weights[f] -= rate * slope / squares[f] ** 0.5
                for a, b in zip(labels, labels[1:]):
                    pairs[a, b] -= 1
                pair_squares += pairs * pairs
                self.pairs -= rate * pairs / np.sqrt(pair_squares)
        return self

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of "main" per block, and expected counts of label pairs."""
        n, step = len(scores), np.exp(self.pairs)
        own = np.exp(np.column_stack([np.zeros(n), np.clip(scores, -30, 30)]))
        ahead, behind = own.copy(), np.ones((n, 2))
        ahead[0] /= ahead[0].sum()
        for i in range(1, n):
            ahead[i] *= ahead[i - 1] @ step
            ahead[i] /= ahead[i].sum()
        for i in range(n - 2, -1, -1):
            behind[i] = step @ (own[i + 1] * behind[i + 1])
            behind[i] /= behind[i].sum()
        both = ahead * behind
        expected = np.zeros((2, 2))
        for i in range(n - 1):
            joint = ahead[i][:, None] * step * (own[i + 1] * behind[i + 1])
            expected += joint / joint.sum()
        return both[:, 1] / both.sum(1), expected

    def score(self, path: tuple[str, ...], text: str, linked: int) -> float:
        above = self.paths.get(path)
        if above is None:
            above = sum(self.weights.get(name, 0.0) for name in set(path))
            if len(self.paths) < PATHS_KEPT:
                self.paths[path] = above
        return above + sum(self.weights.get(f, 0.0) for f in shape_features(text, linked))

    def label(self, scores: list[float]) -> list[int]:
        """The most likely labels of a chain of blocks."""
        (oo, om), (mo, mm) = self.pairs.tolist()
        other, main, steps = 0.0, scores[0] if scores else 0.0, []
        for score in scores[1:]:
            steps.append((main + mo > other + oo, main + mm > other + om))
            other, main = max(other + oo, main + mo), max(other + om, main + mm) + score
        labels = [int(main > other)]
        for step in reversed(steps):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]

    def main_text(self, html: str) -> str:
        blocks = text_blocks(html)
        labels = self.label([self.score(*block) for block in blocks])
        return "\n\n".join(text for (_, text, _), main in zip(blocks, labels) if main)


@functools.cache
def trained_chain() -> BlockChain:
    pages = []
    for html in labelled_pages():
        blocks = [(path, text.replace(MARK, ""), linked, int(text.startswith(MARK))) for path, text, linked in text_blocks(html)]
        blocks = [b for b in blocks if b[1]]
        pages.append(([{*path, *shape_features(text, linked)} for path, text, linked, _ in blocks], [b[3] for b in blocks]))
    return BlockChain().fit(pages)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """``id_col``, the columns ``keep`` and ``text`` per page.

    Character references are decoded, white space within a block becomes one
    space and a blank line parts the blocks, in page order. Null and empty
    pages, and pages without a main text, give an empty text; cut-off pages are
    read as far as they go. Repeated rows stay apart, an empty table gives an
    empty result, and other columns are ignored.
    """
    chain = trained_chain()
    weights, pairs = dict(chain.weights), chain.pairs

    def make():
        reader = BlockChain()
        reader.weights, reader.pairs = weights, pairs

        def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [reader.main_text(html) if html else "" for html in batch.column(0).to_pylist()]
            return pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(texts, pa.string())], names=[*batch.schema.names[1:], "text"]
            )

        return extract

    source = pages.select(F.col(html_col).cast("string").alias("_html"), id_col, *keep)
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema[1:])
    return map_texts(source, make, f"{fields}text string")
