"""Nearest vectors against products with all of them."""

import numpy as np
import pytest

from cohortlab.llm.nearest_vectors import Rounded, nearest_vectors, product_bounds

SCHEMA = "vec_id long, embedding array<float>, id long, block int, vector string"


@pytest.mark.parametrize("block_queries", [7, 10_000])
def test_neighbours_match_all_products(spark, block_queries):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(3000, 24)).astype(np.float32) * draw.choice([0.01, 1, 50], (3000, 1))
    vectors[500:1500] = vectors[500]  # many equal ones
    vectors[1500:1600] = vectors[500] * (1 + draw.normal(size=(100, 24)) * 1e-6)
    vectors = vectors.astype(np.float32)
    rows = [(i, v.tolist(), -i, 1, "x") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] * 24, []]
    rows += [(10_000 + 20 * i, v, 0, 0, None) for i, v in enumerate(odd)] + [(None, [1.0] * 24, 0, 0, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {}
    for r in nearest_vectors(table, table.filter("vec_id % 20 = 0"), block_queries=block_queries).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert found.keys() == set(range(0, 3000, 20))
    exact = vectors.astype(float)
    for query, ranks in found.items():
        scores = (exact * exact[query]).sum(1)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        assert [ranks[i + 1][0] for i in range(20)] == best
        assert [ranks[i + 1][1] for i in range(20)] == pytest.approx(scores[best].tolist(), rel=1e-12)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0]), (3, [0.0, -1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_vectors(table, table.filter("vec_id = 1")).collect()] == [(1, 1, 2, 3.0), (1, 2, 3, -2.0)]
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_bounds_hold():
    draw = np.random.default_rng(4)
    a, b = (Rounded(np.arange(200), draw.normal(size=(200, 30)) * 10.0 ** draw.integers(-5, 6, (200, 1))) for _ in range(2))
    least, most = product_bounds(a, b)
    exact = a.rows @ b.rows.T
    assert (least <= exact).all() and (exact <= most).all()
