"""Plain-Python versions of the training recurrences, for comparison."""

import math

import duckdb
import numpy as np

from cohortlab.plans.models import _PARSED_CTE


def parsed_lines(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("svm_samples", "model_registry", "model_weights"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(
        "WITH " + _PARSED_CTE + " SELECT feed_file, line_no, label, features, u, arrived_at FROM parsed "
        "ORDER BY feed_file, line_no").fetchall()


def pairs(features, n_features=3000):
    return [(f["idx"], f["value"]) for f in features if 0 <= f["idx"] < n_features]


def sigmoid(m):
    return 1 / (1 + math.exp(-m)) if m >= 0 else math.exp(m) / (1 + math.exp(m))


def sgd(rows, eta, mu, penalty, w=None):
    w = np.zeros(3000) if w is None else w.copy()
    for y, feats in rows:
        ps = pairs(feats)
        p = sigmoid(sum(w[i] * v for i, v in ps))
        if penalty == "l2":
            w *= 1 - 2 * eta * mu
            for i, v in ps:
                w[i] += eta * (y - p) * v
        else:
            for i, v in ps:
                w[i] = w[i] + eta * (y - p) * v - (mu / len(ps)) * abs(w[i])
    return w


def auc(scored):
    pos = [s for y, s in scored if y == 1]
    neg = [s for y, s in scored if y == 0]
    return sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
