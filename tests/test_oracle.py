"""Each query with reference SQL returns the same rows as DuckDB on that SQL.

Runs on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tabflow.plans import (
    bank,
    cars,
    completeness,
    housing,
    mushrooms,
    passengers,
    startups,
    tweets,
)
from tests.conftest import data_root
from tests.helpers import assert_same_rows

CASES = [
    (mushrooms.mushroom_class_balance, mushrooms.CLASS_BALANCE_SQL),
    (mushrooms.mushroom_attribute_class_shares, mushrooms.ATTRIBUTE_CLASS_SHARES_SQL),
    (mushrooms.mushroom_category_index, mushrooms.CATEGORY_INDEX_SQL),
    (mushrooms.mushroom_stage_shards, mushrooms.STAGE_SHARDS_SQL),
    (lambda s, d: mushrooms.share_report(s.read.parquet(f"{d}/mushrooms.parquet")),
     mushrooms.SHARE_REPORT_SQL),
    (mushrooms.mushroom_clean_load, mushrooms.CLEAN_LOAD_SQL),
    (tweets.tweet_hashtag_trends, tweets.HASHTAG_TRENDS_SQL),
    (tweets.tweet_user_counts, tweets.USER_COUNTS_SQL),
    (tweets.tweet_source_counts, tweets.SOURCE_COUNTS_SQL),
    (passengers.passengers_preview, passengers.PREVIEW_SQL),
    (passengers.passenger_complete_counts, passengers.COMPLETE_COUNTS_SQL),
    (passengers.titanic_survival_rates, passengers.SURVIVAL_RATES_SQL),
    (passengers.titanic_encoded_features, passengers.ENCODED_FEATURES_SQL),
    (bank.bank_training_table, bank.TRAINING_TABLE_SQL),
    (bank.bank_class_balance, bank.CLASS_BALANCE_SQL),
    (bank.bank_response_by_job, bank.RESPONSE_BY_JOB_SQL),
    (bank.bank_corr_matrix, bank.CORR_MATRIX_SQL),
    (bank.bank_standardized, bank.STANDARDIZED_SQL),
    (lambda s, d: bank.describe_calls(s.read.parquet(f"{d}/bank_calls.parquet")),
     bank.DESCRIBE_SQL),
    (cars.car_training_table, cars.TRAINING_SQL),
    (cars.car_feature_vectors, cars.FEATURE_VECTORS_SQL),
    (housing.housing_training_table, housing.TRAINING_TABLE_SQL),
    (housing.housing_income_price_corr, housing.INCOME_PRICE_CORR_SQL),
    (housing.housing_price_correlations, housing.PRICE_CORRELATIONS_SQL),
    (housing.housing_describe, housing.DESCRIBE_SQL),
    (startups.startup_state_one_hot, startups.STATE_ONE_HOT_SQL),
    (completeness.domain_completeness, completeness.DOMAIN_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[
    getattr(q, "__name__", "q") if getattr(q, "__name__", "") != "<lambda>" else f"case{i}"
    for i, (q, _) in enumerate(CASES)])
def test_matches_reference_sql(spark, folder, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)
