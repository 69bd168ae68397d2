import numpy as np
import pytest

from cohortlab.llm import quality_classifier as qc


@pytest.fixture(scope="module")
def measures(spark):
    """Made-up measures of documents: two text columns, one metadata column."""
    rng = np.random.default_rng(5)
    rows = [(i, [float(a), float(b)], [int(v)], float(s)) for i, (a, b, v, s) in enumerate(
        zip(rng.normal(size=3000), rng.normal(size=3000), rng.integers(0, 4, 3000), rng.random(3000)))]
    table = spark.createDataFrame(rows, "id long, text_view array<double>, values array<int>, size double")
    return table.repartition(5), qc.document_views(table.toArrow())


def text_model():
    view = qc.LogisticView(np.zeros(2), np.ones(2))
    view.weights = np.array([3.0, 0.5, 0.1])
    return view


def test_lessons_take_the_surest_of_all_documents(measures):
    pool, views = measures
    view, lessons = text_model(), []
    free = np.ones(3000, bool)
    for _ in range(3):
        lesson = qc.teach(pool, lessons, 0, view, good=0.6, n_labelled=100)
        odds = view.log_odds(views[0])
        bad, good = free & (odds < lesson.low), free & (odds >= lesson.high)
        # One step of the histogram holds few documents, so the counts are nearly exact.
        assert 60 <= bad.sum() <= 66 and 90 <= good.sum() <= 96
        assert odds[bad].max() <= odds[free & ~bad].min() and odds[good].min() >= odds[free & ~good].max()
        assert lesson.weights == pytest.approx((2 / bad.sum(), 3 / good.sum()))
        lessons.append(lesson)
        free &= ~(bad | good)
        assert (qc.taught(views, lessons)[0] == free).all()
    _, labels, weights = qc.taught(views, lessons, pupil=1)
    assert ((weights > 0) == ~free).all() and (labels[~free] == (odds[~free] > 0)).all()
    assert not qc.taught(views, lessons, pupil=0)[2].any()  # nobody learns from itself


def test_steps_summed_in_tasks_equal_one_over_all_rows(measures):
    pool, views = measures
    view = text_model()
    labels = lambda v: (v[1][:, -1] > 0.5).astype(float)
    slopes = lambda v: view.slopes(v[0], labels(v), np.ones(len(v[0])))
    assert qc.sum_over(pool, slopes, 12) == pytest.approx(slopes(views))


def test_unsure_models_and_small_pools_teach_nothing(measures):
    pool, _ = measures
    view = text_model()
    view.weights = np.array([0.01, 0.0, 0.0])
    lesson = qc.teach(pool, [], 0, view, good=0.5, n_labelled=100)
    assert not (qc.taught(measures[1], [lesson], pupil=1)[2] > 0).any()
    assert qc.teach(pool.limit(0), [], 0, text_model(), good=0.5, n_labelled=100) is None
