"""Quality rules for documents as a short-circuit cascade.

A document fails as soon as one rule rejects it, so the order of the rules
decides the cost. Each rule is timed on a small sample and its rejections are
counted there; rules then run by rejections per second, highest first. The
order changes the speed only, never a verdict. Everything runs as Spark
expressions.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.sources.workspace import run_folder, write_and_read

SPACE = "[ \\t-\\r]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """``rejects`` builds a condition over ``text``, ``n_lines`` and the measures."""

    name: str
    rejects: Callable[[], Column]


def _share(part: Column, whole: str, limit: float) -> Column:
    return part > F.col(whole) * limit


#: Limits that ordinary prose of any alphabetic language stays well inside.
RULES = (
    Rule("word_length", lambda: (F.col("word_chars") < 2 * F.col("n_words")) | _share(F.col("word_chars"), "n_words", 15)),
    Rule("symbols", lambda: _share(F.col("n_symbols"), "n_words", 0.1)),
    Rule("repeated_lines", lambda: _share(F.col("n_dup_lines"), "n_lines", 0.4)),
    Rule("ellipses", lambda: _share(F.regexp_count("text", F.lit("(?m)(?:\\.\\.\\.|\u2026)$")), "n_lines", 0.3)),
    Rule("bullets", lambda: _share(F.regexp_count("text", F.lit("(?m)^[ \\t]*[-*\u2022]")), "n_lines", 0.9)),
    Rule("capitals", lambda: _share(F.regexp_count("text", F.lit("\\p{Lu}")), "word_chars", 0.4)),
    Rule("letters", lambda: F.regexp_count("text", F.lit("\\p{L}")) < F.col("word_chars") * 0.5),
)


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_lines`` and the measures of each text.

    * ``n_words``, ``word_chars``: words and the characters in them
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_lines``, ``n_dup_lines``: lines with a word; those equal to an earlier one
    * ``n_repeat_words``: words in three-word windows that occur twice or more

    Most texts repeat no window, which the distinct hashes of their windows
    show. For the others, the windows are sorted with their positions, so that
    repeated ones lie side by side.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    staged = docs.withColumns({
        "_words": F.array_remove(F.split(text, SPACE), ""),
        "_lines": lines,
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
    })
    starts = F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0)))
    hashes = F.transform(
        starts, lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2))
    )
    windows = F.transform(
        starts,
        lambda word, i: F.struct(
            F.concat_ws(" ", word, F.get("_words", i + 1), F.get("_words", i + 2)).alias("w"), i.alias("at")
        ),
    )
    staged = staged.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": hashes,
    })
    staged = staged.withColumn(
        "_sorted", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.sort_array(windows))
    )
    repeated = F.transform(
        "_sorted",
        lambda x, i: F.when(
            (x["w"] == F.get("_sorted", i - 1)["w"]) | (x["w"] == F.get("_sorted", i + 1)["w"]), x["at"]
        ),
    )
    staged = staged.withColumn("_at", F.sort_array(F.array_compact(repeated)))
    # A window covers three words, or fewer where the next repeated one begins.
    covered = F.aggregate(
        F.transform("_at", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_at", i + 1) - at, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return staged.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop(
        "_words", "_lines", "_hashes", "_sorted", "_at"
    )


def order_rules(measured: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 1000) -> list[Rule]:
    """``rules`` by rejections per second on ``sample_rows`` rows of ``measured``."""
    sample = write_and_read(measured.limit(sample_rows), run_folder(measured.sparkSession, "rule_sample"))

    def seconds(condition: Column) -> tuple[float, int]:
        times, rejected = [], 0
        for _ in range(2):  # the first run also compiles
            start = time.perf_counter()
            rejected = sample.agg(F.count_if(condition)).first()[0]
            times.append(time.perf_counter() - start)
        return min(times), rejected

    idle, _ = seconds(F.lit(False))
    value = {}
    for rule in rules:
        took, rejected = seconds(rule.rejects())
        value[rule.name] = rejected / max(took - idle, 1e-3)
    return sorted(rules, key=lambda rule: -value[rule.name])


def passes(rules: list[Rule]) -> Column:
    """True if no rule rejects the row; later rules run only on what earlier ones passed."""
    verdict = F.when(F.coalesce(rules[0].rejects(), F.lit(False)), False)
    for rule in rules[1:]:
        verdict = verdict.when(F.coalesce(rule.rejects(), F.lit(False)), False)
    return verdict.otherwise(True)


def judge_quality(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text",
    min_words: int = 50, max_repeat_percent: int = 50,
) -> DataFrame:
    """Identifier, measures, ``base_failed`` and ``kept`` per document.

    Too short texts and texts mostly made of repeated windows fail at once
    (``base_failed``); the rules judge the others. Null and empty texts have
    zero measures and fail. Repeated rows are judged alike, an empty table
    gives an empty result, and other columns are ignored.
    """
    slim = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = order_rules(measure_texts(slim), rules)
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return (
        measure_texts(slim)
        .withColumn("base_failed", base_failed)
        .select(
            F.col("_id").alias(id_col), *MEASURES, "base_failed",
            F.when(F.col("base_failed"), False).otherwise(passes(ordered)).alias("kept"),
        )
    )
