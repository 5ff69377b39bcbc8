"""Classifiers: logistic regression and decision trees on ``pyspark.ml``.

Inputs are DataFrames with a double ``label`` and a vector ``features``
column (see :class:`tabflow.operators.features.FeatureSpec`).  Scoring adds
``prediction`` plus ``probability`` and ``raw`` as plain double arrays, so
results need no ML vector type downstream.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.relational import in_key_order

# Second-order steps converge in less than ten passes.  On separable classes, which have no
# optimum, each step halves the remaining error at least, so these passes bring it near zero.
NEWTON_PASSES = 25
NEWTON_TOL = 1e-8
NEWTON_FEATURES = 4096  # Spark's limit: the executors sum a features x features matrix
# The first-order fit needs a tight tolerance for coefficients at the likelihood optimum.
LOGISTIC_MAX_ITER = 500
LOGISTIC_TOL = 1e-10


def fit_logistic(
    train: DataFrame,
    family: str = "auto",
    max_iter: int = LOGISTIC_MAX_ITER,
    tol: float = LOGISTIC_TOL,
    threshold: float = 0.5,
    penalty: float = 0.0,
) -> LogisticRegressionModel:
    """Logistic regression with intercept, without regularisation by default.

    Two label values give the binary model (predict 1 when the probability
    exceeds ``threshold``); three or more give the multinomial model, which
    predicts the most probable class.  ``penalty`` weighs half the squared
    coefficients of the features at unit sample deviation.

    The binary model without a penalty is fitted by second-order steps
    (:func:`newton_logistic`), in a few passes over the rows.  Other models, and
    those with more than 4,096 features, take first-order steps.  A fit that uses up
    its steps gives a ``RuntimeWarning``.
    """
    if not penalty and family != "multinomial":
        rows = train.select(F.col("label").cast("double").alias("label"), "features").persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            n_values, width = _shape(rows)
            if n_values == 2 and 0 < width <= NEWTON_FEATURES:
                return newton_logistic(rows, threshold, min(max_iter, NEWTON_PASSES))
            return _first_order(rows, family, max_iter, tol, threshold, penalty)
        finally:
            rows.unpersist()
    return _first_order(train, family, max_iter, tol, threshold, penalty)


def _shape(rows: DataFrame) -> tuple[int, int]:
    """Number of label values if they are among 0 and 1, else 0, and the features' width."""
    found = rows.agg(F.count_if(F.col("label") == 0) > 0, F.count_if(F.col("label") == 1) > 0,
                     F.count_if(~F.col("label").isin(0.0, 1.0)) > 0, F.any_value("features")).first()
    return (0 if found[2] else found[0] + found[1]), (found[3].size if found[3] is not None else 0)


def newton_logistic(rows: DataFrame, threshold: float = 0.5,
                    passes: int = NEWTON_PASSES) -> LogisticRegressionModel:
    """Binary logistic regression by second-order steps, each one pass over ``rows``.

    ``rows`` has labels 0 and 1 and should be cached.  Where the features separate
    the classes, wholly or for some of the rows, no finite coefficients are best; the
    fit then ends after ``passes`` with a ``RuntimeWarning``, and its predictions part
    the classes.
    """
    fitted = GeneralizedLinearRegression(
        family="binomial", link="logit", maxIter=passes, tol=NEWTON_TOL, regParam=0.0).fit(rows)
    if fitted.summary.numIterations >= passes:
        warnings.warn(f"the logistic fit has not converged in {passes} passes; where features separate the classes, "
                      "the coefficients have no finite optimum", RuntimeWarning, stacklevel=3)
    jvm = rows.sparkSession._jvm
    model = jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        jvm.org.apache.spark.ml.util.Identifiable.randomUID("logreg"), fitted._java_obj.coefficients(),
        fitted.intercept)
    return LogisticRegressionModel(model).setThreshold(threshold)


def _first_order(train: DataFrame, family: str, max_iter: int, tol: float, threshold: float,
                 penalty: float) -> LogisticRegressionModel:
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=penalty, elasticNetParam=0.0,
        fitIntercept=True, family=family, maxIter=max_iter, tol=tol, threshold=threshold,
    )
    model = lr.fit(train)
    if model.summary.totalIterations >= max_iter:
        warnings.warn(f"the logistic fit has not converged in {max_iter} iterations", RuntimeWarning, stacklevel=3)
    return model


def classify(model, df: DataFrame, features: str = "features") -> DataFrame:
    """Apply a fitted classifier: adds ``prediction``, ``probability`` and ``raw``.

    ``probability`` and ``raw`` are double arrays indexed by class number.
    The input feature vector column is dropped from the output.
    """
    out = model.setFeaturesCol(features).transform(df)
    return (
        out.withColumn("probability", vector_to_array(F.col(model.getProbabilityCol())))
        .withColumn("raw", vector_to_array(F.col(model.getRawPredictionCol())))
        .drop(features, model.getRawPredictionCol())
    )


def evaluate(model, test: DataFrame) -> DataFrame:
    """Score a held-out table and grade it in one call: ``(n, accuracy)``."""
    scored = classify(model, test)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.coalesce(F.col("label") == F.col("prediction"), F.lit(False)).cast("double"))
        .alias("accuracy"),
    )


def logistic_coefficients(spark: SparkSession, model: LogisticRegressionModel,
                          names: Sequence[str]) -> DataFrame:
    """``(term, coefficient)`` of a binary logistic model: intercept first."""
    coef = model.coefficients.toArray()
    rows = [("intercept", float(model.intercept))]
    rows += [(n, float(c)) for n, c in zip(names, coef)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def fit_tree(train: DataFrame, max_depth: int = 3, seed: int = 42, max_bins: int = 32,
             impurity: str = "gini", key: Sequence[str] = ()) -> DecisionTreeClassificationModel:
    """Classification tree (Gini impurity by default) of depth at most ``max_depth``.

    Above some 10,000 rows the thresholds tried come from a sample of each partition.
    With ``key``, the columns that identify a row, the tree is the same however
    ``train`` is laid out.
    Grown level by level, one pass over rows that the estimator caches per level.
    """
    tree = DecisionTreeClassifier(
        featuresCol="features", labelCol="label", maxDepth=max_depth, maxBins=max_bins,
        impurity=impurity, seed=seed,
    )
    return tree.fit(in_key_order(train, key) if key else train)


@dataclass
class Leaf:
    """One leaf of a fitted tree: its conditions and predicted class number."""

    leaf: int
    conditions: list[tuple[int, str, float]]
    prediction: float

    def rule(self, names: Sequence[str]) -> str:
        return " AND ".join(f"{names[i]} {op} {thr!r}" for i, op, thr in self.conditions)


def tree_leaves(model: DecisionTreeClassificationModel) -> list[Leaf]:
    """Leaves of a fitted tree from left to right, numbered from 0.

    The fitted tree is read from the JVM model object (a model-sized value);
    left branches hold ``feature <= threshold``.
    """
    leaves: list[Leaf] = []

    def walk(node, path):
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            if split.getClass().getSimpleName() != "ContinuousSplit":
                raise ValueError("only continuous splits are supported")
            i, thr = int(split.featureIndex()), float(split.threshold())
            walk(node.leftChild(), path + [(i, "<=", thr)])
            walk(node.rightChild(), path + [(i, ">", thr)])
        else:
            leaves.append(Leaf(len(leaves), path, float(node.prediction())))

    walk(model._java_obj.rootNode(), [])
    return leaves


def leaf_column(leaves: Sequence[Leaf], features: Sequence[Column]) -> Column:
    """Leaf number reached by each row, evaluated as a SQL ``CASE``.

    ``features`` are the double-valued expressions the tree was trained on,
    in slot order.
    """
    expr = None
    for lf in leaves:
        cond = F.lit(True)
        for i, op, thr in lf.conditions:
            x = features[i].cast("double")
            cond = cond & ((x <= F.lit(thr)) if op == "<=" else (x > F.lit(thr)))
        expr = F.when(cond, F.lit(lf.leaf)) if expr is None else expr.when(cond, F.lit(lf.leaf))
    return expr


def tree_segments(model: DecisionTreeClassificationModel, df: DataFrame,
                  names: Sequence[str], features: Sequence[Column],
                  class_names: Sequence[str] | None = None) -> DataFrame:
    """``(leaf, rule, prediction, n)``: rows reaching each leaf of the tree.

    Every row satisfies exactly one rule; only leaves reached by at least
    one row are listed.  ``prediction`` is the class name when
    ``class_names`` is given, else the class number as text.
    """
    leaves = tree_leaves(model)
    rules = F.array(*[F.lit(lf.rule(names)) for lf in leaves])
    labels = [class_names[int(lf.prediction)] if class_names else str(lf.prediction)
              for lf in leaves]
    preds = F.array(*[F.lit(p) for p in labels])
    counts = df.select(leaf_column(leaves, features).alias("leaf")).groupBy("leaf").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select(
        F.col("leaf").cast("int").alias("leaf"),
        F.element_at(rules, F.col("leaf") + 1).alias("rule"),
        F.element_at(preds, F.col("leaf") + 1).alias("prediction"),
        "n",
    )
