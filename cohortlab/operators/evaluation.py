"""ROC curves, AUC and log loss over scored samples.

Scores are grouped by (rounded) value first, so ties form one point; the
running counts of positives and negatives in descending score order come
from range-partitioned running totals, never from a single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.ordering import running_totals

_ALL = "_all_rows"


def _grouped_scores(scores: DataFrame, by: list[str], score_col: str, label_col: str, decimals: int | None):
    s = F.col(score_col)
    if decimals is not None:
        s = F.round(s, decimals)
    return (
        scores.select(*by, s.alias("threshold"), F.col(label_col).alias("_y"))
        .groupBy(*by, "threshold")
        .agg(
            F.count(F.when(F.col("_y") == 1, 1)).alias("pos"),
            F.count(F.when(F.col("_y") != 1, 1)).alias("neg"),
        )
    )


def _with_group(scores: DataFrame, by) -> tuple[DataFrame, list[str]]:
    by = list(by or [])
    if by:
        return scores, by
    return scores.withColumn(_ALL, F.lit(1)), [_ALL]


def _rate(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def _cumulative(scores: DataFrame, keys: list[str], score_col: str, label_col: str, decimals: int | None):
    """Per group and distinct score, positives and negatives at that score
    and at or above it (descending running totals), with the group totals."""
    grouped = _grouped_scores(scores, keys, score_col, label_col, decimals)
    cum = running_totals(grouped, [F.col("threshold").desc()], ["pos", "neg"], group_cols=keys)
    totals = cum.groupBy(*keys).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return cum.join(totals, keys)


def _points(cum: DataFrame, keys: list[str]) -> DataFrame:
    points = cum.select(
        *keys,
        F.col("threshold").cast("double").alias("threshold"),
        _rate(F.col("cum_neg"), F.col("n_neg")).alias("fpr"),
        _rate(F.col("cum_pos"), F.col("n_pos")).alias("tpr"),
    )
    zero_if_both = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.lit(0.0))
    origin = cum.select(*keys, "n_pos", "n_neg").dropDuplicates(keys).select(
        *keys, F.lit(None).cast("double").alias("threshold"), zero_if_both.alias("fpr"), zero_if_both.alias("tpr")
    )
    return points.unionByName(origin)


def _area(cum: DataFrame, keys: list[str]) -> DataFrame:
    area = cum.groupBy(*keys).agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("_area"),
        F.first("n_pos").alias("n_pos"),
        F.first("n_neg").alias("n_neg"),
    )
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return area.select(
        *keys,
        (F.col("n_pos") + F.col("n_neg")).alias("n"),
        "n_pos",
        "n_neg",
        F.when(both, F.col("_area") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
    )


def _drop_all(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.drop(_ALL) if _ALL in keys else df


def roc_curve(scores: DataFrame, by=(), score_col: str = "probability", label_col: str = "label",
              decimals: int | None = 9) -> DataFrame:
    """One point per distinct score ``t`` (high to low): ``fpr`` and ``tpr``
    among samples scoring at least ``t``, plus an origin row with a null
    threshold. Every threshold is kept, collinear ones too; rates are null
    when a class is absent."""
    scores, keys = _with_group(scores, by)
    return _drop_all(_points(_cumulative(scores, keys, score_col, label_col, decimals), keys), keys)


def roc_auc(scores: DataFrame, by=(), score_col: str = "probability", label_col: str = "label",
            decimals: int | None = None) -> DataFrame:
    """Area under the ROC curve per group: the chance that a random positive
    outscores a random negative, ties counting half. Scores are compared as they are. Null with one class.
    Also returns ``n`` (scored samples), ``n_pos`` and ``n_neg``."""
    scores, keys = _with_group(scores, by)
    return _drop_all(_area(_cumulative(scores, keys, score_col, label_col, decimals), keys), keys)


def roc_and_auc(scores: DataFrame, by=(), score_col: str = "probability", label_col: str = "label",
                decimals: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``(roc_curve, roc_auc)`` from one pass of running totals."""
    scores, keys = _with_group(scores, by)
    cum = _cumulative(scores, keys, score_col, label_col, decimals).checkpoint(eager=True)
    return _drop_all(_points(cum, keys), keys), _drop_all(_area(cum, keys), keys)


def log_loss(scores: DataFrame, by=(), score_col: str = "probability", label_col: str = "label",
             eps: float = 1e-15) -> DataFrame:
    """Negative log-likelihood per group, summed (``total``) and averaged
    (``mean``), with probabilities clipped to ``[eps, 1 - eps]`` because
    ``ln(0)`` has no value."""
    scores, keys = _with_group(scores, by)
    p = F.least(F.greatest(F.col(score_col), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label_col).cast("double")
    term = -y * F.ln(p) - (F.lit(1.0) - y) * F.ln(F.lit(1.0) - p)
    out = scores.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(term).alias("total")).withColumn(
        "mean", F.when(F.col("n") > 0, F.col("total") / F.col("n"))
    )
    return out.drop(_ALL) if _ALL in keys else out


def calibration(scores: DataFrame, by=(), bins: int = 10, score_col: str = "probability",
                label_col: str = "label") -> DataFrame:
    """Per group and equal-width probability bin (``bin`` 0 holds [0, 1/bins),
    the last one includes 1): samples, mean predicted probability and the
    observed share of positives."""
    scores, keys = _with_group(scores, by)
    b = F.least(F.floor(F.col(score_col) * bins), F.lit(bins - 1)).cast("int")
    out = scores.groupBy(*keys, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(score_col).alias("mean_probability"),
        F.avg((F.col(label_col) == 1).cast("double")).alias("positive_rate"),
    )
    return _drop_all(out, keys)
