"""Physical plans: one scan per report, pruned columns, pushed filters, no Python."""

from __future__ import annotations

import re

import pytest

from tabflow.operators.profiling import corr_matrix, corr_with, describe, row_counts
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


def plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas")


@pytest.mark.parametrize("job", [
    mushrooms.mushroom_class_balance, mushrooms.mushroom_attribute_class_shares,
    tweets.tweet_user_counts, tweets.tweet_source_counts,
    passengers.passenger_complete_counts, passengers.titanic_survival_rates,
    passengers.passengers_preview, bank.bank_corr_matrix, bank.bank_response_by_job,
    bank.bank_split_balance, housing.housing_price_correlations, housing.housing_describe,
    cars.car_feature_vectors,
    startups.startup_state_one_hot,
], ids=lambda f: f.__name__)
def test_single_table_jobs_scan_once_without_python(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1, text
    assert not PYTHON_NODES.search(text)


def test_category_index_numbers_a_checkpoint_of_the_counts(spark, sf001):
    # The table is scanned once, while the counted values are checkpointed;
    # the returned plan numbers the checkpoint and never rescans the table.
    text = plan(mushrooms.mushroom_category_index(spark, sf001))
    assert not re.findall(r"^\(\d+\) Scan parquet", text, re.M), text
    assert "Scan ExistingRDD" in text
    assert not PYTHON_NODES.search(text)


def test_completeness_scans_each_table_once(spark, sf001):
    text = plan(completeness.domain_completeness(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == len(completeness.DOMAIN_TABLES)


def test_reports_are_one_aggregate_scan(spark, sf001):
    df = spark.read.parquet(f"{sf001}/bank_calls.parquet")
    for report in (row_counts(df), describe(df), corr_with(df, "age", bank.NUMERIC),
                   corr_matrix(df, bank.NUMERIC)):
        assert len(re.findall(r"^\(\d+\) Scan parquet", plan(report), re.M)) == 1


def test_column_pruning_reaches_the_scan(spark, sf001):
    text = plan(tweets.tweet_user_counts(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint>" in text


def test_missing_value_filters_are_pushed_down(spark, sf001):
    text = plan(cars.car_feature_vectors(spark, sf001))
    pushed = re.search(r"PushedFilters: \[(.*)\]", text).group(1)
    for c in cars.ATTRIBUTES:
        assert f"IsNotNull({c})" in pushed


def test_preview_is_a_top_n_not_a_sort(spark, sf001):
    text = plan(passengers.passengers_preview(spark, sf001))
    assert "TakeOrderedAndProject" in text and "Sort " not in text


def test_split_needs_no_shuffle(spark, sf001):
    from tabflow.operators.features import assign_split

    df = spark.read.parquet(f"{sf001}/bank_calls.parquet")
    assert "Exchange" not in plan(assign_split(df, ["call_id"]))


def mushroom_value_counts(spark, data_dir):
    """The counting step of the category index, before its values are numbered."""
    from tabflow.operators.features import category_counts
    from tabflow.sources import read_table

    df = read_table(spark, data_dir, mushrooms.TABLE)
    return category_counts(df, [mushrooms.CLASS, *mushrooms.ATTRIBUTES])


@pytest.mark.parametrize("job", [
    mushrooms.mushroom_class_balance, mushrooms.mushroom_attribute_class_shares,
    mushroom_value_counts, tweets.tweet_user_counts, tweets.tweet_source_counts,
    passengers.titanic_survival_rates, passengers.passenger_split, bank.bank_response_by_job,
    bank.bank_split_balance, bank.bank_corr_matrix,
], ids=lambda f: f.__name__)
def test_grouped_reports_combine_before_the_shuffle(spark, sf001, job):
    text = plan(job(spark, sf001))
    # The operator right below the first exchange in the tree is a partial aggregate.
    tree = text.split("\n\n")[0]
    lines = tree.splitlines()
    i = next(n for n, line in enumerate(lines) if "Exchange" in line)
    assert "HashAggregate" in lines[i + 1] or "Expand" in lines[i + 1]


def test_hot_key_counts_stay_exact(spark):
    from pyspark.sql import functions as F

    from tabflow.operators.profiling import value_counts

    # One made-up author writes a third of all rows.
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(4242)).otherwise(F.col("id")).alias("user_id"))
    counts = {r.user_id: r.n for r in value_counts(df.repartition(12), "user_id").collect()}
    assert counts[4242] == 10000 and sum(counts.values()) == 30000
    text = plan(value_counts(df.repartition(12), "user_id"))
    assert "partial_count" in text
