import os

import pytest

from cohortlab.plans import features as plans
from cohortlab.sources.tables import read_table
from oracle import assert_same

CASES = [
    ("count_features", plans.COUNT_FEATURES_SQL),
    ("feature_dictionary_fit", plans.FEATURE_DICTIONARY_FIT_SQL),
    ("encode_features", plans.ENCODE_FEATURES_SQL),
    ("feature_maxima", plans.FEATURE_MAXIMA_SQL),
    ("normalize_features", plans.NORMALIZE_FEATURES_SQL),
    ("assemble_vectors", plans.ASSEMBLE_VECTORS_SQL),
    ("build_samples", plans.BUILD_SAMPLES_SQL),
    ("svmlight_lines", plans.SVMLIGHT_LINES_SQL),
    ("train_test_split", plans.TRAIN_TEST_SPLIT_SQL),
    ("mortality_feature_etl", plans.MORTALITY_FEATURE_ETL_SQL),
    ("feature_means", plans.FEATURE_MEANS_SQL),
    ("patients_without_samples", plans.PATIENTS_WITHOUT_SAMPLES_SQL),
    ("unencoded_codes", plans.UNENCODED_CODES_SQL),
    ("windowed_lab_summary", plans.WINDOWED_LAB_SUMMARY_SQL),
    ("cohort_feature_balance", plans.COHORT_FEATURE_BALANCE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(plans, name)(spark, data_dir), data_dir, sql)


def test_balance_needs_only_samples_and_dictionary(spark, small_dir):
    def stored_inputs(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD")

    events, outcomes = (read_table(spark, small_dir, name) for name in ("patient_events", "mortality"))
    stages = plans.build_feature_stages(events, outcomes)
    balance = plans.cohort_feature_balance(spark, small_dir)
    assert stored_inputs(balance) == stored_inputs(stages.samples) + stored_inputs(stages.dictionary)
