"""SVMLight text: ``label idx:value idx:value ...`` with zero-based ids.

Parsing and formatting are column expressions (split, regex checks,
``transform``), so they run inside whole-stage code rather than in Python.
Spark's own ``libsvm`` reader is not used: it rejects zero-based ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import NUMBER_PATTERN

_EDGE_SPACE = r"^[ \t\r]+|[ \t\r]+$"
_SPACE_RUN = r"[ \t\r]+"


_NUM_BODY = NUMBER_PATTERN[1:-1]
# A whole well-formed line: a numeric label, then whitespace-separated
# ``idx:value`` tokens. The possessive repeat never steps back, so lines may
# hold any number of tokens.
_LINE_PATTERN = rf"^{_NUM_BODY}([ \t\r]+[0-9]+:{_NUM_BODY})*+$"


def with_parsed(df: DataFrame, line_col: str = "line", out: str = "p") -> DataFrame:
    """Add struct ``out = (ok, label, features, tokens)`` parsed from
    ``line_col``. ``ok`` is false when the label is not a number equal to 0
    or 1, or any further token is not ``idx:value`` with a non-negative
    integer id and a decimal value. Pairs keep their written order, repeats
    and large ids included. The trimmed text and its tokens are computed
    once, in their own projections, and one regular expression checks the
    whole line."""
    staged = df.withColumn("_trimmed", F.regexp_replace(F.col(line_col), _EDGE_SPACE, "")).withColumn(
        "_tokens", F.split("_trimmed", _SPACE_RUN)
    )
    tokens = F.col("_tokens")
    parsed = F.transform(
        F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
        lambda t: F.struct(
            F.substring_index(t, ":", 1).try_cast("int").alias("idx"),
            F.substring_index(t, ":", -1).try_cast("double").alias("value"),
        ),
    )
    staged = staged.withColumn("_label", F.element_at(tokens, 1).try_cast("double")).withColumn("_pairs", parsed)
    ok = (
        F.col("_trimmed").rlike(_LINE_PATTERN)
        & F.col("_label").isin(0.0, 1.0)
        & F.forall("_pairs", lambda p: p["idx"].isNotNull())
    )
    return staged.withColumn(
        out,
        F.struct(
            F.coalesce(ok, F.lit(False)).alias("ok"),
            F.col("_label").cast("int").alias("label"),
            F.col("_pairs").alias("features"),
            tokens.alias("tokens"),
        ),
    ).drop("_trimmed", "_tokens", "_label", "_pairs")


def parse_svm_samples(lines: DataFrame, key_cols=("feed_file", "line_no"), extra_cols=("arrived_at",)) -> DataFrame:
    """Delivered lines to a sample table: one row per distinct key whose line
    parses, with ``label`` and ``features``. Rows sharing a key are copies
    of one delivered line, so any one of them stands for the key."""
    keys = list(key_cols)
    deduped = lines.dropDuplicates(keys).select(*keys, *extra_cols, "line")
    parsed = with_parsed(deduped)
    return parsed.where(F.col("p.ok")).select(
        *keys, *extra_cols, F.col("p.label").alias("label"), F.col("p.features").alias("features")
    )


def svm_line_defects(lines: DataFrame, n_features: int = 3000) -> DataFrame:
    """Per distinct line, flags for malformed or irregular text; only lines
    with a raised flag are returned."""
    deduped = lines.dropDuplicates(["feed_file", "line_no"]).select("feed_file", "line_no", "line")
    # A column of its own, so that the ids are taken from a line once and not for each flag or pair.
    flagged = with_parsed(deduped).withColumn("_ids", F.transform("p.features", lambda f: f["idx"]))
    ok, ids = F.col("p.ok"), F.col("_ids")
    out = flagged.select(
        "feed_file",
        "line_no",
        (~ok).alias("unparseable"),
        (ok & (F.size(F.col("p.features")) == 0)).alias("label_only"),
        (ok & (ids != F.sort_array(ids))).alias("unsorted"),
        (ok & (F.size(F.array_distinct(ids)) < F.size(ids))).alias("repeated_idx"),
        (ok & F.exists(ids, lambda i: i >= n_features)).alias("out_of_range"),
        (F.col("line") != F.array_join(F.filter(F.col("p.tokens"), lambda t: t != ""), " ")).alias(
            "irregular_space"
        ),
    )
    flags = ["unparseable", "label_only", "unsorted", "repeated_idx", "out_of_range", "irregular_space"]
    any_flag = F.lit(False)
    for f in flags:
        any_flag = any_flag | F.col(f)
    return out.where(any_flag)


def format_svmlight(label: Column, features: Column) -> Column:
    """``label idx:value ...`` with six decimals and no trailing space."""
    pairs = F.transform(features, lambda f: F.format_string("%d:%.6f", f["idx"], f["value"]))
    return F.concat_ws(" ", label.cast("string"), F.array_join(pairs, " "))


def write_svmlight(samples: DataFrame, path: str, order_by: str | None = None, mode: str = "errorifexists") -> None:
    """Write one SVMLight line per sample as text. ``samples`` needs either a
    ``line`` column or ``label`` and ``features``. With ``order_by`` the
    files are globally ordered by that column (a range-partitioned sort).
    Existing data at ``path`` is kept unless another ``mode`` is asked for."""
    if "line" in samples.columns:
        lines = samples
    else:
        lines = samples.withColumn("line", format_svmlight(F.col("label"), F.col("features")))
    if order_by:
        lines = lines.orderBy(order_by)
    lines.select("line").write.mode(mode).text(path)


def read_svmlight(spark: SparkSession, path: str) -> DataFrame:
    """Read SVMLight text files into ``(source_file, position, label,
    features)``. ``position`` orders lines within one read of the files;
    lines that do not parse are dropped."""
    raw = spark.read.text(path).select(
        F.input_file_name().alias("source_file"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    parsed = with_parsed(raw)
    return parsed.where(F.col("p.ok")).select(
        "source_file", "position", F.col("p.label").alias("label"), F.col("p.features").alias("features")
    )
