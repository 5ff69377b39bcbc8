"""Car fuel-economy jobs: feature arrays, least-squares fit, residuals and scores.

``MPG`` is the label and is NULL for cars that were never measured; those
cars are scored with the model fitted on the complete ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions import col, complete_row, is_missing
from tabflow.operators import evaluation, regression
from tabflow.operators.cleaning import drop_incomplete
from tabflow.operators.features import FeatureSpec, assign_split, prepare
from tabflow.operators.relational import sql
from tabflow.sources import read_table

TABLE = "cars"
KEY = "car_id"
LABEL = "MPG"
# The six car attributes, in model order.
ATTRIBUTES = ["CYLINDERS", "DISPLACEMENT", "HORSEPOWER", "WEIGHT", "ACCELERATION", "MODELYEAR"]
# What-if car scored by the fitted model (values bound to ATTRIBUTES by name).
SCENARIO = {"CYLINDERS": 4, "DISPLACEMENT": 91.0, "HORSEPOWER": 67, "WEIGHT": 1965,
            "ACCELERATION": 15.0, "MODELYEAR": 82}
SEED = 42

# Reference SQL: the six attributes of each complete car as one array.
FEATURE_VECTORS_SQL = """
SELECT car_id, MPG,
       [CAST(CYLINDERS AS DOUBLE), DISPLACEMENT, CAST(HORSEPOWER AS DOUBLE),
        CAST(WEIGHT AS DOUBLE), ACCELERATION, CAST(MODELYEAR AS DOUBLE)] AS features
FROM cars
WHERE CYLINDERS IS NOT NULL AND DISPLACEMENT IS NOT NULL AND NOT isnan(DISPLACEMENT)
  AND HORSEPOWER IS NOT NULL AND WEIGHT IS NOT NULL AND ACCELERATION IS NOT NULL
  AND NOT isnan(ACCELERATION) AND MODELYEAR IS NOT NULL
"""


# The statement that picks label and attributes for the fuel-economy model.
TRAINING_SQL = f"SELECT {LABEL} AS label, {', '.join(ATTRIBUTES)} FROM cars"


def car_training_table(spark: SparkSession, data_dir: str, statement: str = TRAINING_SQL) -> DataFrame:
    """Result of an SQL ``statement`` over the table, which it calls ``cars``."""
    return sql(spark, statement, cars=read_table(spark, data_dir, TABLE))


def spec() -> FeatureSpec:
    return FeatureSpec().add_numeric(*ATTRIBUTES)


def car_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each car with all six attributes, as ``(car_id, MPG, features)``."""
    df = read_table(spark, data_dir, TABLE)
    return drop_incomplete(df, ATTRIBUTES).select(KEY, LABEL, spec().array().alias("features"))


def fitted_rows(df: DataFrame) -> DataFrame:
    """Cars with nothing missing in any column: the rows the full model is fitted on."""
    return drop_incomplete(df)


def fit_full(df: DataFrame):
    """Least-squares fit of MPG on the six attributes over all complete cars."""
    return regression.fit_linear(prepare(fitted_rows(df), spec(), col(LABEL)))


def car_mpg_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(term, coefficient)`` of the fuel-economy model."""
    model = fit_full(read_table(spark, data_dir, TABLE))
    return regression.coefficients(spark, model, ATTRIBUTES)


def car_mpg_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-car fitted value and residual over the fitted rows."""
    df = read_table(spark, data_dir, TABLE)
    model = fit_full(df)
    scored = regression.score(model, prepare(fitted_rows(df), spec(), col(LABEL), keep=[KEY]))
    return evaluation.residuals(scored).select(
        KEY, F.col("label").alias(LABEL), "prediction", "residual")


def car_mpg_unmeasured_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted MPG for cars never measured but with all six attributes."""
    df = read_table(spark, data_dir, TABLE)
    model = fit_full(df)
    todo = df.filter(is_missing(df, LABEL) & complete_row(df, ATTRIBUTES))
    return regression.score(model, prepare(todo, spec(), keep=[KEY])).select(KEY, "prediction")


def car_mpg_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quality ``(n, rmse, mse, r2)`` and the prediction for the scenario car.

    The scenario row is appended to the fitted rows with a flag, so one
    aggregate over the scored rows yields both the metrics and the scenario
    prediction, without a join.
    """
    df = read_table(spark, data_dir, TABLE)
    model = fit_full(df)
    rows = prepare(fitted_rows(df), spec(), col(LABEL))
    return regression.fit_quality_with_scenario(
        model, rows, spec(), spark.createDataFrame([SCENARIO]), "scenario_mpg")


def car_mpg_holdout_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model fitted on a keyed 70% split; ``(split, n, rmse, mse, r2)`` for both parts."""
    df = read_table(spark, data_dir, TABLE)
    kept = drop_incomplete(df, [LABEL, *ATTRIBUTES])
    data = prepare(assign_split(kept, [KEY], seed=SEED), spec(), col(LABEL), keep=["split"])
    model = regression.fit_linear(data.filter(F.col("split") == "train"))
    return evaluation.regression_metrics(regression.score(model, data), by=["split"])
