"""Least-squares regression on ``pyspark.ml``.

Fits use the normal equations wherever Spark supports it: the executors
accumulate the features x features Gram matrix in one pass and the Spark driver
solves the small system, which gives the exact least-squares solution without
iterating.  Inputs carry a double ``label`` and a vector ``features``.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.evaluation import regression_metric_columns


# For features too wide for the normal equations.
MAX_ITER = 1000
TOL = 1e-10


def fit_linear(train: DataFrame, solver: str = "auto", max_iter: int = MAX_ITER,
               tol: float = TOL) -> LinearRegressionModel:
    """Ordinary least squares with intercept and no regularisation.

    ``auto`` solves the normal equations where Spark can hold them (up to 4,096
    features), and iterates on wider features.  A fit that uses up ``max_iter`` gives
    a ``RuntimeWarning``.
    """
    model = LinearRegression(
        featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
        fitIntercept=True, solver=solver, maxIter=max_iter, tol=tol,
    ).fit(train)
    if model.summary.totalIterations >= max_iter:
        warnings.warn(f"the least-squares fit has not converged in {max_iter} iterations", RuntimeWarning, stacklevel=2)
    return model


def score(model: LinearRegressionModel, df: DataFrame, features: str = "features") -> DataFrame:
    """Adds ``prediction``; the feature vector column is dropped."""
    return model.setFeaturesCol(features).transform(df).drop(features)


def score_scenarios(model: LinearRegressionModel, features, scenarios: DataFrame,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Predict for unlabelled what-if rows.

    ``features`` is the :class:`~tabflow.operators.features.FeatureSpec` (or
    fitted features) the model was trained on; its expressions bind the
    scenario columns by name, so column order in ``scenarios`` is free.
    """
    rows = scenarios.select(*keep, features.vector().alias("features"))
    return score(model, rows)


def fit_quality_with_scenario(model: LinearRegressionModel, rows: DataFrame, features,
                              scenario: DataFrame, name: str) -> DataFrame:
    """One row: ``n, rmse, mse, r2`` over ``rows`` and the prediction for ``scenario``.

    ``rows`` carries ``label`` and ``features``; the one-row ``scenario``
    is bound to ``features`` by column name.  It is appended to the rows
    with a flag, so a single aggregate over the scored rows yields both the
    fit metrics and the scenario prediction (named ``name``), without a join.
    """
    flagged = rows.select(F.lit(False).alias("scenario"), "label", "features").unionByName(
        scenario.select(F.lit(True).alias("scenario"), F.lit(None).cast("double").alias("label"),
                        features.vector().alias("features")))
    scored = score(model, flagged)
    return scored.agg(
        *regression_metric_columns(where=~F.col("scenario")),
        F.max(F.when(F.col("scenario"), F.col("prediction"))).alias(name),
    )


def coefficients(spark: SparkSession, model: LinearRegressionModel, names: Sequence[str]) -> DataFrame:
    """``(term, coefficient)``: ``'intercept'`` first, then one row per feature."""
    rows = [("intercept", float(model.intercept))]
    rows += [(n, float(c)) for n, c in zip(names, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def fit_history(spark: SparkSession, model: LinearRegressionModel) -> DataFrame:
    """``(solver, total_iterations, iteration, objective)`` of the fit.

    One row per entry of the objective history.  The normal-equation solver
    reports zero iterations and a history of ``[0.0]``.
    """
    summary = model.summary
    history = list(summary.objectiveHistory) or [None]
    solver = model.getOrDefault("solver")
    if solver == "auto":  # only the iterative solver reports iterations
        solver = "l-bfgs" if summary.totalIterations else "normal"
    rows = [(solver, int(summary.totalIterations), i, h)
            for i, h in enumerate(history)]
    return spark.createDataFrame(
        rows, "solver string, total_iterations int, iteration int, objective double")
