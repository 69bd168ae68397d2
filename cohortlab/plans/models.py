"""Jobs over delivered SVMLight samples and stored models: parsing, audits,
scoring, ensembles, ROC/AUC, log loss, bagging and the model store.

Delivered lines are keyed by ``(feed_file, line_no)``; rows sharing a key are
copies of one line. Test lines are those whose hash-derived draw ``u`` is at
most 0.2, training lines the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import evaluation, sampling, scoring
from cohortlab.operators.cohorts import deal_by_patient
from cohortlab.sources import svmlight
from cohortlab.sources.model_store import load_models, save_models
from cohortlab.sources.tables import read_table
from cohortlab.sources.workspace import run_folder, write_and_read

KEY = ["feed_file", "line_no"]


def delivered_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return svmlight.parse_svm_samples(read_table(spark, data_dir, "svm_samples"))


def stored_models(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "model_registry"), read_table(spark, data_dir, "model_weights")


def ensemble_members(registry: DataFrame, name: str) -> DataFrame:
    return registry.where(F.col("ensemble") == name)


_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_U = "CAST(('0x' || substr(md5('6505:' || {k}), 1, 8)) AS BIGINT) / 4294967296.0"
_LINE_U = _U.format(k="feed_file || ':' || CAST(line_no AS VARCHAR)")

_PARSED_CTE = rf"""
d AS (
  SELECT feed_file, line_no, min(arrived_at) AS arrived_at, min(line) AS line
  FROM svm_samples GROUP BY feed_file, line_no
),
t AS (
  SELECT *, string_split_regex(regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g'), '[ \t\r]+') AS tok
  FROM d
),
p AS (
  SELECT feed_file, line_no, arrived_at, tok[1] AS lab, tok[2:] AS pairs,
         list_transform(tok[2:], lambda x: {{'idx': TRY_CAST(split_part(x, ':', 1) AS INTEGER),
                                            'value': TRY_CAST(split_part(x, ':', 2) AS DOUBLE)}}) AS features
  FROM t
),
parsed AS (
  SELECT feed_file, line_no, arrived_at, CAST(TRY_CAST(lab AS DOUBLE) AS INTEGER) AS label, features,
         {_LINE_U} AS u
  FROM p
  WHERE regexp_full_match(lab, '{_NUM}')
    AND TRY_CAST(lab AS DOUBLE) IN (0, 1)
    AND len(list_filter(pairs, lambda x: NOT regexp_full_match(x, '[0-9]+:{_NUM}'))) = 0
    AND len(list_filter(features, lambda f: f.idx IS NULL OR f.value IS NULL)) = 0
),
models AS (SELECT DISTINCT model_id, ensemble FROM model_registry),
spread AS (
  SELECT q.feed_file, q.line_no, q.label, q.u, m.model_id, m.ensemble, q.features
  FROM parsed q CROSS JOIN models m
),
pairs AS (SELECT feed_file, line_no, model_id, unnest(features) AS f FROM spread),
margins AS (
  SELECT pr.feed_file, pr.line_no, pr.model_id, sum(coalesce(w.weight, 0) * pr.f.value) AS margin
  FROM pairs pr LEFT JOIN model_weights w ON w.model_id = pr.model_id AND w.idx = pr.f.idx
  GROUP BY pr.feed_file, pr.line_no, pr.model_id
),
member AS (
  SELECT s.feed_file, s.line_no, s.label, s.u, s.model_id, s.ensemble,
         coalesce(m.margin, 0.0) AS margin, 1.0 / (1.0 + exp(-coalesce(m.margin, 0.0))) AS probability
  FROM spread s LEFT JOIN margins m USING (feed_file, line_no, model_id)
),
ens AS (
  SELECT feed_file, line_no, label, u, ensemble, avg(probability) AS probability
  FROM member GROUP BY feed_file, line_no, label, u, ensemble
)"""

PARSE_SVM_SAMPLES_SQL = f"""
WITH {_PARSED_CTE}
SELECT feed_file, line_no, arrived_at, label, features FROM parsed
"""

SVM_FEATURE_STATS_SQL = f"""
WITH {_PARSED_CTE},
ps AS (
  SELECT feed_file, line_no, label, f.idx AS idx, count(*) AS n_pairs, sum(f.value) AS sum_value
  FROM (SELECT feed_file, line_no, label, unnest(features) AS f FROM parsed)
  GROUP BY feed_file, line_no, label, f.idx
)
SELECT idx, count(*) AS samples, count(*) FILTER (WHERE label = 1) AS positives,
       sum(sum_value) / sum(n_pairs) AS mean_value
FROM ps GROUP BY idx
"""

PREDICT_PROBA_SQL = f"""
WITH {_PARSED_CTE}
SELECT feed_file, line_no, model_id, margin, probability FROM member
"""

PREDICT_LABEL_SQL = f"""
WITH {_PARSED_CTE}
SELECT feed_file, line_no, label, probability,
       CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS predicted,
       (CASE WHEN probability > 0.5 THEN 1 ELSE 0 END) = label AS correct
FROM member WHERE ensemble = 'baseline'
"""

PREDICT_ENSEMBLE_SQL = f"""
WITH {_PARSED_CTE}
SELECT feed_file, line_no, ensemble, probability FROM ens
"""

ROC_CURVE_SQL = f"""
WITH {_PARSED_CTE},
g AS (
  SELECT round(probability, 9) AS t, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label <> 1) AS neg
  FROM ens WHERE ensemble = 'bag5' AND u <= 0.2 GROUP BY 1
),
c AS (SELECT t, sum(pos) OVER (ORDER BY t DESC) AS cp, sum(neg) OVER (ORDER BY t DESC) AS cn FROM g),
tot AS (SELECT sum(pos) AS n_pos, sum(neg) AS n_neg FROM g)
SELECT t AS threshold, CASE WHEN n_neg > 0 THEN cn / n_neg END AS fpr,
       CASE WHEN n_pos > 0 THEN cp / n_pos END AS tpr
FROM c, tot
UNION ALL
SELECT NULL, CASE WHEN n_pos > 0 AND n_neg > 0 THEN 0.0 END, CASE WHEN n_pos > 0 AND n_neg > 0 THEN 0.0 END FROM tot
"""

LOG_LOSS_SQL = f"""
WITH {_PARSED_CTE},
c AS (SELECT model_id, label, least(greatest(probability, 1e-15), 1 - 1e-15) AS p FROM member WHERE u <= 0.2)
SELECT m.model_id, count(c.model_id) AS n,
       sum(-c.label * ln(c.p) - (1 - c.label) * ln(1 - c.p)) AS total,
       sum(-c.label * ln(c.p) - (1 - c.label) * ln(1 - c.p)) / nullif(count(c.model_id), 0) AS mean
FROM (SELECT DISTINCT model_id FROM model_registry) m LEFT JOIN c ON c.model_id = m.model_id
GROUP BY m.model_id
"""

_AUC_TEMPLATE = """
WITH {cte},
s AS (SELECT {key} AS k, label, round(probability, 9) AS p FROM {src} WHERE u <= 0.2),
pn AS (
  SELECT a.k, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS wins
  FROM s a JOIN s b ON a.k = b.k AND a.label = 1 AND b.label = 0 GROUP BY a.k
),
cnt AS (SELECT k, count(*) AS n_all, count(*) FILTER (WHERE label = 1) AS n_pos,
               count(*) FILTER (WHERE label = 0) AS n_neg FROM s GROUP BY k)
"""

EVALUATE_STORED_MODELS_SQL = _AUC_TEMPLATE.format(cte=_PARSED_CTE, key="model_id", src="member") + """
SELECT m.model_id, coalesce(cnt.n_all, 0) AS n_test,
       CASE WHEN cnt.n_pos > 0 AND cnt.n_neg > 0 THEN coalesce(pn.wins, 0) / (cnt.n_pos * cnt.n_neg) END AS auc
FROM (SELECT DISTINCT model_id FROM model_registry) m
LEFT JOIN cnt ON cnt.k = m.model_id LEFT JOIN pn ON pn.k = m.model_id
"""

EVALUATE_STORED_ENSEMBLES_SQL = _AUC_TEMPLATE.format(cte=_PARSED_CTE, key="ensemble", src="ens") + """
SELECT e.ensemble, e.members, coalesce(cnt.n_all, 0) AS n_test,
       CASE WHEN cnt.n_pos > 0 AND cnt.n_neg > 0 THEN coalesce(pn.wins, 0) / (cnt.n_pos * cnt.n_neg) END AS auc
FROM (SELECT ensemble, count(*) AS members FROM model_registry GROUP BY ensemble) e
LEFT JOIN cnt ON cnt.k = e.ensemble LEFT JOIN pn ON pn.k = e.ensemble
"""

BAG_SAMPLES_SQL = f"""
WITH {_PARSED_CTE}
SELECT CAST(m AS INTEGER) AS model_id, feed_file, line_no
FROM parsed, range(5) r(m)
WHERE u > 0.2
  AND {_U.format(k="feed_file || ':' || CAST(line_no AS VARCHAR) || ':' || CAST(m AS VARCHAR)")} < 0.4
"""

MODEL_STORE_ROUNDTRIP_SQL = """
SELECT w.model_id, r.ensemble, r.eta, r.mu, r.penalty, w.idx, w.weight
FROM model_weights w JOIN model_registry r ON r.model_id = w.model_id
"""

_STORED_VALUES_CTE = """
last AS (SELECT patient_id, max(event_date) AS d FROM patient_events GROUP BY patient_id),
kept AS (
  SELECT e.patient_id, f.idx, f.max_value
  FROM patient_events e JOIN last l ON l.patient_id = e.patient_id
  JOIN feature_dictionary f ON f.event_id = e.event_id
  WHERE date_diff('day', e.event_date, l.d) BETWEEN 0 AND 2000 AND e.value IS NOT NULL
),
cnt AS (
  SELECT patient_id, idx, CAST(count(*) AS DOUBLE) / any_value(max_value) AS v
  FROM kept GROUP BY patient_id, idx
),
mem AS (SELECT model_id FROM model_registry WHERE ensemble = 'bag5')"""

SCORE_NEW_PATIENTS_SQL = f"""
WITH {_STORED_VALUES_CTE},
marg AS (
  SELECT l.patient_id, m.model_id, coalesce(sum(w.weight * c.v), 0.0) AS margin
  FROM last l CROSS JOIN mem m
  LEFT JOIN cnt c ON c.patient_id = l.patient_id
  LEFT JOIN model_weights w ON w.model_id = m.model_id AND w.idx = c.idx
  GROUP BY l.patient_id, m.model_id
),
e AS (SELECT patient_id, avg(1.0 / (1.0 + exp(-margin))) AS p FROM marg GROUP BY patient_id),
nf AS (SELECT patient_id, count(*) AS n FROM cnt GROUP BY patient_id)
SELECT l.patient_id, CAST(coalesce(nf.n, 0) AS INTEGER) AS n_features, e.p AS probability,
       CASE WHEN e.p > 0.5 THEN 1 ELSE 0 END AS predicted
FROM last l JOIN e ON e.patient_id = l.patient_id LEFT JOIN nf ON nf.patient_id = l.patient_id
"""


def parse_svm_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered_samples(spark, data_dir)


def svm_line_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    return svmlight.svm_line_defects(read_table(spark, data_dir, "svm_samples"))




def svm_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature id: samples carrying it, positive samples, mean value over
    all its pairs. The per-sample step reuses the dedupe's partitioning."""
    pairs = delivered_samples(spark, data_dir).select(
        *KEY, "label", F.explode("features").alias("f")
    )
    per_sample = pairs.groupBy(*KEY, "label", F.col("f.idx").alias("idx")).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.sum("f.value").alias("sum_value")
    )
    return per_sample.groupBy("idx").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("label") == 1, 1)).alias("positives"),
        (F.sum("sum_value") / F.sum("n_pairs")).alias("mean_value"),
    )


def _member_scores(spark: SparkSession, data_dir: str, samples: DataFrame | None = None,
                   registry: DataFrame | None = None) -> DataFrame:
    reg, weights = stored_models(spark, data_dir)
    registry = reg if registry is None else registry
    samples = delivered_samples(spark, data_dir) if samples is None else samples
    return scoring.sample_margins(samples, KEY, registry, weights, carry_cols=["label"])


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    return _member_scores(spark, data_dir).select(*KEY, "model_id", "margin", "probability")


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    registry, _ = stored_models(spark, data_dir)
    scores = _member_scores(spark, data_dir, registry=ensemble_members(registry, "baseline"))
    return scoring.predict_label(scores).select(
        *KEY, "label", "probability", "predicted", (F.col("predicted") == F.col("label")).alias("correct")
    )


def _ensemble_scores(spark: SparkSession, data_dir: str, samples: DataFrame | None = None,
                     ensemble: str | None = None) -> DataFrame:
    registry, weights = stored_models(spark, data_dir)
    members = registry if ensemble is None else ensemble_members(registry, ensemble)
    samples = delivered_samples(spark, data_dir) if samples is None else samples
    return scoring.ensemble_scores(samples, KEY, members, weights, carry_cols=["label"])


def predict_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ensemble_scores(spark, data_dir).select(*KEY, "ensemble", "probability")


def test_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.split_lines(delivered_samples(spark, data_dir), "test")


def training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.split_lines(delivered_samples(spark, data_dir), "train")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _ensemble_scores(spark, data_dir, samples=test_samples(spark, data_dir), ensemble="bag5")
    return evaluation.roc_curve(scores)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _member_scores(spark, data_dir, samples=test_samples(spark, data_dir))
    registry, _ = stored_models(spark, data_dir)
    per_model = evaluation.log_loss(scores, by=["model_id"])
    return registry.select("model_id").distinct().join(per_model, "model_id", "left").select(
        "model_id", F.coalesce(F.col("n"), F.lit(0)).alias("n"), "total", "mean"
    )


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the test lines with every stored model (loaded from its model
    tables), writes scores and ROC points per model, and reports AUC."""
    out = run_folder(spark, "evaluate_stored_models")
    save_models(*stored_models(spark, data_dir), f"{out}/models")
    registry, weights = load_models(spark, f"{out}/models")
    scores = scoring.sample_margins(test_samples(spark, data_dir), KEY, registry, weights, carry_cols=["label"])
    scores = write_and_read(scores, f"{out}/scores")
    roc, auc = evaluation.roc_and_auc(scores, by=["model_id"])
    roc.write.mode("overwrite").parquet(f"{out}/roc")
    return registry.select("model_id").distinct().join(auc, "model_id", "left").select(
        "model_id", F.coalesce(F.col("n"), F.lit(0)).alias("n_test"), "auc"
    )


def evaluate_stored_ensembles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the test lines with every stored ensemble (mean member
    probability), writes per-line scores and ROC points, reports AUC."""
    out = run_folder(spark, "evaluate_stored_ensembles")
    registry, _ = stored_models(spark, data_dir)
    scores = _ensemble_scores(spark, data_dir, samples=test_samples(spark, data_dir))
    scores = write_and_read(scores, f"{out}/scores")
    roc, auc = evaluation.roc_and_auc(scores, by=["ensemble"])
    roc.write.mode("overwrite").parquet(f"{out}/roc")
    members = registry.groupBy("ensemble").agg(F.count(F.lit(1)).alias("members"))
    return members.join(auc, "ensemble", "left").select(
        "ensemble", "members", F.coalesce(F.col("n"), F.lit(0)).alias("n_test"), "auc"
    )


def bag_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    bags = sampling.bag_samples(training_samples(spark, data_dir), n_models=5, ratio=0.4)
    return bags.select("model_id", *KEY)


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every registered model to fresh model tables, reads them back
    and returns each stored weight with its registry row."""
    out = run_folder(spark, "model_store")
    save_models(*stored_models(spark, data_dir), out)
    registry, weights = load_models(spark, out)
    return weights.join(registry, "model_id").select(
        "model_id", "ensemble", "eta", "mu", "penalty", "idx", "weight"
    )


def stored_space_values(events: DataFrame, last: DataFrame, dictionary: DataFrame, days: int = 2000) -> DataFrame:
    """``(patient_id, idx, value)``: events with a value, a stored code and
    ``0 <= index_date - event_date <= days``, counted per patient and id and
    scaled by the stored maximum (which may give values above 1)."""
    book = scoring.bounded_broadcast(dictionary.select("event_id", "idx", "max_value"), 1_000_000)
    coded = events.where(F.col("value").isNotNull()).join(book, "event_id")
    coded, last = deal_by_patient(coded.select("patient_id", "event_date", "idx", "max_value"), last)
    kept = coded.join(last, "patient_id").where(F.datediff("index_date", "event_date").between(0, days))
    return kept.groupBy("patient_id", "idx", "max_value").agg(F.count(F.lit(1)).alias("n")).select(
        "patient_id", F.col("idx").cast("int").alias("idx"),
        (F.col("n").cast("double") / F.col("max_value").cast("double")).alias("value"),
    )


def last_event_dates(events: DataFrame) -> DataFrame:
    return events.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.max("event_date").alias("index_date")
    )


def stored_space_vectors(events: DataFrame, dictionary: DataFrame, days: int = 2000,
                         index: DataFrame | None = None) -> DataFrame:
    """``index`` with the ``features`` of each patient in a stored feature
    space. It holds ``patient_id`` and ``index_date``, by default every event
    patient at the latest event date. Patients with nothing to count get an
    empty vector."""
    if index is None:
        index = last_event_dates(events)
    vectors = stored_space_values(events, index, dictionary, days).groupBy("patient_id").agg(
        F.array_sort(F.collect_list(F.struct("idx", "value"))).alias("features")
    )
    empty = F.array().cast(vectors.schema["features"].dataType)
    return index.join(vectors, "patient_id", "left").select(*index.columns, F.coalesce("features", empty).alias("features"))


def score_new_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every patient's recent history with the stored dictionary and
    maxima and ensemble 'bag5', at the patient's latest event date."""
    events = read_table(spark, data_dir, "patient_events")
    dictionary = read_table(spark, data_dir, "feature_dictionary")
    registry, weights = stored_models(spark, data_dir)
    members = ensemble_members(registry, "bag5")
    vectors = stored_space_vectors(events, dictionary)
    ens = scoring.ensemble_scores(vectors.withColumn("n_features", F.size("features")), ["patient_id"],
                                  members, weights, carry_cols=["n_features"])
    return scoring.predict_label(ens).select(
        "patient_id", F.col("n_features").cast("int"), "probability", "predicted"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored feature id: the share of delivered samples carrying it and
    the mean of its delivered values, against the share of event patients
    carrying it and its mean scaled value when their histories are encoded
    with the stored dictionary and maxima. Large gaps show features whose
    meaning or scale has drifted since the models were trained."""
    events = read_table(spark, data_dir, "patient_events")
    dictionary = read_table(spark, data_dir, "feature_dictionary")
    n_stored = dictionary.agg(F.max("idx") + 1).scalar()
    delivered = delivered_samples(spark, data_dir)
    n_delivered = delivered.agg(F.count(F.lit(1))).scalar()
    # Each id of a sample once more, without a value: carriers are counted without comparing keys.
    value = lambda f: F.struct(f["idx"].alias("idx"), f["value"].alias("value"), F.lit(0).alias("carrier"))
    once = lambda i: F.struct(i.alias("idx"), F.lit(None).cast("double").alias("value"), F.lit(1).alias("carrier"))
    ids = F.array_distinct(F.transform("features", lambda f: f["idx"]))
    d = (
        delivered.select(F.explode(F.concat(F.transform("features", value), F.transform(ids, once))).alias("f"))
        .where(F.col("f.idx") < n_stored)
        .groupBy(F.col("f.idx").alias("idx"))
        .agg(F.sum("f.carrier").alias("d_carriers"), F.avg("f.value").alias("delivered_mean"))
    )
    n_patients = events.agg(F.count_distinct("patient_id")).scalar()
    e = (
        stored_space_values(events, last_event_dates(events), dictionary)
        .groupBy("idx")
        .agg(F.count(F.lit(1)).alias("e_carriers"), F.avg("value").alias("event_mean"))
    )
    return d.join(e, "idx", "full_outer").select(
        F.col("idx").cast("int").alias("idx"),
        (F.coalesce(F.col("d_carriers"), F.lit(0)) / n_delivered).alias("delivered_share"),
        (F.coalesce(F.col("e_carriers"), F.lit(0)) / n_patients).alias("event_share"),
        "delivered_mean",
        "event_mean",
    )


FEATURE_DRIFT_SQL = f"""
WITH {_PARSED_CTE},
dpairs AS (
  SELECT feed_file, line_no, f.idx AS idx, f.value AS value
  FROM (SELECT feed_file, line_no, unnest(features) AS f FROM parsed)
  WHERE f.idx < (SELECT max(idx) + 1 FROM feature_dictionary)
),
dstat AS (
  SELECT idx, count(DISTINCT (feed_file, line_no)) AS d_carriers, avg(value) AS delivered_mean
  FROM dpairs GROUP BY idx
),
last AS (SELECT patient_id, max(event_date) AS md FROM patient_events GROUP BY patient_id),
kept AS (
  SELECT e.patient_id, f.idx, f.max_value
  FROM patient_events e JOIN last l ON l.patient_id = e.patient_id
  JOIN feature_dictionary f ON f.event_id = e.event_id
  WHERE date_diff('day', e.event_date, l.md) BETWEEN 0 AND 2000 AND e.value IS NOT NULL
),
cnt AS (
  SELECT patient_id, idx, CAST(count(*) AS DOUBLE) / any_value(max_value) AS v
  FROM kept GROUP BY patient_id, idx
),
ev AS (SELECT idx, count(*) AS e_carriers, avg(v) AS event_mean FROM cnt GROUP BY idx)
SELECT CAST(coalesce(dstat.idx, ev.idx) AS INTEGER) AS idx,
       coalesce(dstat.d_carriers, 0) / (SELECT count(*) FROM parsed) AS delivered_share,
       coalesce(ev.e_carriers, 0) / (SELECT count(*) FROM last) AS event_share,
       dstat.delivered_mean, ev.event_mean
FROM dstat FULL OUTER JOIN ev ON dstat.idx = ev.idx
"""


def ensemble_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored ensemble and probability tenth on the held-out delivered
    samples: how many samples, their mean predicted probability and the
    observed share of positives."""
    scores = _ensemble_scores(spark, data_dir, samples=test_samples(spark, data_dir))
    return evaluation.calibration(scores, by=["ensemble"]).select(
        "ensemble", "bin", "n", "mean_probability", "positive_rate")


ENSEMBLE_CALIBRATION_SQL = f"""
WITH {_PARSED_CTE},
binned AS (
  SELECT ensemble, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin, probability, label
  FROM ens WHERE u <= 0.2
)
SELECT ensemble, bin, count(*) AS n, avg(probability) AS mean_probability,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate
FROM binned GROUP BY ensemble, bin
"""
