"""Model evaluation: residuals, fit metrics, confusion counts and accuracy.

Every metric is one aggregate over the scored rows, computed on the
executors; predictions are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import percent


def residuals(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Adds ``residual = label - prediction``."""
    return scored.withColumn("residual", F.col(label) - F.col(prediction))


def regression_metric_columns(label: str = "label", prediction: str = "prediction",
                              where: Column | None = None) -> list[Column]:
    """Aggregates ``n, rmse, mse, r2`` over the rows where ``where`` holds."""
    y = F.col(label) if where is None else F.when(where, F.col(label))
    e = y - F.col(prediction)
    mse = F.avg(e * e)
    n = F.count(F.lit(1)) if where is None else F.count_if(where)
    return [
        n.alias("n"),
        F.sqrt(mse).alias("rmse"),
        mse.alias("mse"),
        (F.lit(1.0) - F.try_divide(mse, F.var_pop(y))).alias("r2"),
    ]


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                       by: Sequence[str] = ()) -> DataFrame:
    """``(*by, n, rmse, mse, r2)``: MSE is SSE / n; R² is 1 - SSE / SST.

    SST is taken around the mean label of the same rows (of each group when
    ``by`` is given).  R² is NULL when the label is constant.
    """
    aggs = regression_metric_columns(label, prediction)
    if by:
        return scored.groupBy(*by).agg(*aggs)
    return scored.agg(*aggs)


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(label, prediction, n)`` for each pair that occurs."""
    return scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))


def binary_outcomes(scored: DataFrame, positive=1.0, label: str = "label",
                    prediction: str = "prediction") -> DataFrame:
    """One row: ``n, tp, tn, fp, fn``, each count as a share of n, and accuracy."""
    y_pos = F.col(label) == F.lit(positive)
    p_pos = F.col(prediction) == F.lit(positive)
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y_pos & p_pos).alias("tp"),
        F.count_if(~y_pos & ~p_pos).alias("tn"),
        F.count_if(~y_pos & p_pos).alias("fp"),
        F.count_if(y_pos & ~p_pos).alias("fn"),
    )
    share = {k: F.try_divide(F.col(k).cast("double"), F.col("n")).alias(f"{k}_share")
             for k in ("tp", "tn", "fp", "fn")}
    return counts.select(
        "n", "tp", "tn", "fp", "fn", *share.values(),
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("n")).alias("accuracy"),
    )


def _accuracy_aggs(label: str, prediction: str, with_pct: bool) -> list[Column]:
    # A missing label (for example a class unseen in training) is never correct.
    hit = F.coalesce(F.col(label) == F.col(prediction), F.lit(False))
    acc = F.avg(hit.cast("double"))
    out = [F.count(F.lit(1)).alias("n"), acc.alias("accuracy")]
    if with_pct:
        # From the counts: 100 times the rounded share could fall just short of a half.
        out.append(percent(F.count_if(hit), F.count(F.lit(1)), 0).cast("bigint").alias("accuracy_pct"))
    return out


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction",
             with_pct: bool = False) -> DataFrame:
    """``(n, accuracy[, accuracy_pct])``: share of rows predicted correctly.

    ``accuracy_pct`` is ``round(100 * accuracy)``, half up, as a whole number.
    """
    return scored.agg(*_accuracy_aggs(label, prediction, with_pct))


def accuracy_by(scored: DataFrame, by: str, label: str = "label", prediction: str = "prediction",
                with_pct: bool = False) -> DataFrame:
    """Accuracy per value of ``by`` (for example per split part)."""
    return scored.groupBy(by).agg(*_accuracy_aggs(label, prediction, with_pct))
