"""Startup profit jobs: one-hot state and two least-squares profit models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions import col
from tabflow.operators import evaluation, regression
from tabflow.operators.cleaning import drop_incomplete
from tabflow.operators.features import (
    FeaturePipeline,
    FeatureSpec,
    assign_split,
    category_ranks,
    category_totals,
    prepare,
    rank_slots,
    with_ranks,
)
from tabflow.sources import read_table

TABLE = "startups"
KEY = "startup_id"
LABEL = "Profit"
SPENDS = ["rd_spend", "Administration", "marketing_spend"]
STATE = "State"
USED = [*SPENDS, STATE, LABEL]
SEED = 42

# Reference SQL: k-1 state indicators ranked by falling frequency, ties by text.
STATE_ONE_HOT_SQL = """
WITH r AS (SELECT State, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, State) - 1 AS idx
           FROM startups WHERE State IS NOT NULL GROUP BY State),
k AS (SELECT COUNT(*) AS k FROM r)
SELECT s.startup_id, s.State,
       list_transform(range(GREATEST(k.k - 1, 0)),
                      lambda i: CASE WHEN r.idx = i THEN 1.0 ELSE 0.0 END::DOUBLE) AS state_vec
FROM startups s LEFT JOIN r ON s.State = r.State, k
"""


def startup_state_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(startup_id, State, state_vec)``: k-1 indicators, ranked over all states."""
    df = read_table(spark, data_dir, TABLE)
    ranks = category_ranks(df, [STATE])
    k = category_totals(ranks, [STATE])[STATE]
    return with_ranks(df, ranks, [STATE]).select(
        KEY, STATE, rank_slots(F.col(f"rank_{STATE}"), k).alias("state_vec"))


def startup_profit_index_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(term, coefficient)`` of profit on the spends and the state's frequency rank."""
    df = drop_incomplete(read_table(spark, data_dir, TABLE), USED)
    ranked = with_ranks(df, category_ranks(df, [STATE]), [STATE])
    spec = FeatureSpec().add_numeric(*SPENDS).add("state_rank", col(f"rank_{STATE}"))
    model = regression.fit_linear(prepare(ranked, spec, col(LABEL)))
    return regression.coefficients(spark, model, spec.names)


def fit_split_model(df: DataFrame) -> DataFrame:
    """Split, encode State on train only, fit on train; all kept rows scored."""
    data = assign_split(drop_incomplete(df, USED), [KEY], seed=SEED)
    features = FeaturePipeline(numeric=SPENDS, categorical=[STATE])
    fitted = features.fit(data.filter(F.col("split") == "train"))
    prepared = fitted.transform(data, col(LABEL), keep=[KEY, "split"])
    model = regression.fit_linear(prepared.filter(F.col("split") == "train"))
    return regression.score(model, prepared)


def startup_profit_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(split, n, rmse, mse, r2)`` of the one-hot model on both parts."""
    scored = fit_split_model(read_table(spark, data_dir, TABLE))
    return evaluation.regression_metrics(scored, by=["split"])


def startup_profit_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-startup fitted profit and residual of the one-hot model, both parts."""
    scored = fit_split_model(read_table(spark, data_dir, TABLE))
    return evaluation.residuals(scored).select(
        KEY, "split", F.col("label").alias(LABEL), "prediction", "residual")
