"""Housing area jobs: price correlations and the least-squares price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions import col
from tabflow.operators import evaluation, regression
from tabflow.operators.cleaning import drop_incomplete, project
from tabflow.operators.features import FeatureSpec, assign_split, prepare
from tabflow.operators.profiling import corr, corr_with, describe
from tabflow.plans.sql_text import corr_sql
from tabflow.sources import read_table

TABLE = "housing"
KEY = "listing_id"
LABEL = "Price"
# The five area averages, in model order.
FEATURES = ["avg_area_income", "avg_area_house_age", "avg_area_number_of_rooms",
            "avg_area_number_of_bedrooms", "area_population"]
# What-if area scored by the fitted model (values bound to FEATURES by name).
SCENARIO = {"avg_area_income": 79545.4, "avg_area_house_age": 5.7,
            "avg_area_number_of_rooms": 7.01, "avg_area_number_of_bedrooms": 4.1,
            "area_population": 23087.0}
SEED = 42


# Reference SQL: correlation of area income with price.
INCOME_PRICE_CORR_SQL = f"SELECT {corr_sql('avg_area_income', 'Price')} AS r FROM housing"

# Reference SQL: correlation of every numeric column with price.
PRICE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, {corr_sql(c, 'Price')} AS r FROM housing"
    for c in [*FEATURES, "Price"]
)

# Reference SQL: count, mean, sample deviation, minimum and maximum of the
# area averages and the price.
DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, COUNT({c}) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, CAST(min({c}) AS VARCHAR) AS min, "
    f"CAST(max({c}) AS VARCHAR) AS max FROM housing"
    for c in [*FEATURES, LABEL]
)


# Reference SQL: the price model's input.
TRAINING_TABLE_SQL = f"SELECT {LABEL} AS label, {', '.join(FEATURES)} FROM housing"


def housing_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price as ``label``, then the five area averages in model order."""
    return project(read_table(spark, data_dir, TABLE), FEATURES, label=LABEL)


def spec() -> FeatureSpec:
    return FeatureSpec().add_numeric(*FEATURES)


def fitted_rows(df: DataFrame) -> DataFrame:
    return drop_incomplete(df, [*FEATURES, LABEL])


def fit_full(df: DataFrame):
    return regression.fit_linear(prepare(fitted_rows(df), spec(), col(LABEL)))


def housing_income_price_corr(spark: SparkSession, data_dir: str,
                              a: str = "avg_area_income", b: str = LABEL) -> DataFrame:
    """Pearson correlation of two columns, skipping rows where either is missing."""
    return corr(read_table(spark, data_dir, TABLE), a, b)


def housing_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every numeric column with the price, the price included."""
    return corr_with(read_table(spark, data_dir, TABLE), LABEL, [*FEATURES, LABEL])


def housing_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the area averages and the price: count, mean, sample stddev, min, max.

    The look at the table that comes before fitting the price model; one
    aggregate pass.
    """
    return describe(read_table(spark, data_dir, TABLE), [*FEATURES, LABEL])


def house_price_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(term, coefficient)`` of the price model over all complete areas."""
    return regression.coefficients(spark, fit_full(read_table(spark, data_dir, TABLE)), FEATURES)


def house_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quality ``(n, rmse, mse, r2)`` and the prediction for the scenario area."""
    df = read_table(spark, data_dir, TABLE)
    model = fit_full(df)
    rows = prepare(fitted_rows(df), spec(), col(LABEL))
    return regression.fit_quality_with_scenario(
        model, rows, spec(), spark.createDataFrame([SCENARIO]), "scenario_price")


def house_price_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-area fitted price and residual of the full model."""
    df = read_table(spark, data_dir, TABLE)
    model = fit_full(df)
    scored = regression.score(model, prepare(fitted_rows(df), spec(), col(LABEL), keep=[KEY]))
    return evaluation.residuals(scored).select(
        KEY, F.col("label").alias(LABEL), "prediction", "residual")


def house_price_fit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solver, iteration count and objective history of the full price fit."""
    return regression.fit_history(spark, fit_full(read_table(spark, data_dir, TABLE)))


def house_price_holdout_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model fitted on a keyed 70% split; ``(split, n, rmse, mse, r2)`` for both parts."""
    df = fitted_rows(read_table(spark, data_dir, TABLE))
    data = prepare(assign_split(df, [KEY], seed=SEED), spec(), col(LABEL), keep=["split"])
    model = regression.fit_linear(data.filter(F.col("split") == "train"))
    return evaluation.regression_metrics(regression.score(model, data), by=["split"])
