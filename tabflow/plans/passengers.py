"""Ship passenger jobs: preview, completeness, survival rates and a survival classifier.

Repeated records are exact copies sharing a ``PassengerId``; they count as
separate rows everywhere and always fall in the same split part.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions import col
from tabflow.operators import classification, evaluation
from tabflow.operators.cleaning import drop_incomplete, preview
from tabflow.operators.features import (
    FeatureSpec,
    assemble,
    assign_split,
    category_ranks,
    category_totals,
    fit_one_hot,
    prepare,
    rank_slots,
    with_ranks,
)
from tabflow.operators.profiling import class_share_columns, row_counts
from tabflow.plans.sql_text import pct_sql
from tabflow.sources import read_parquet, read_table

TABLE = "passengers"
KEY = "PassengerId"
LABEL = "Survived"
CATEGORIES = ["Sex", "Embarked"]
# Columns the survival model uses; rows missing any of them are dropped.
USED = ["Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"]
SEED = 42

# Reference SQL: the twenty records with the smallest ids.
PREVIEW_SQL = "SELECT * FROM passengers ORDER BY PassengerId LIMIT 20"

# Reference SQL: rows before and after dropping any row with a missing value.
COMPLETE_COUNTS_SQL = """
SELECT COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE PassengerId IS NOT NULL AND Survived IS NOT NULL
         AND Pclass IS NOT NULL AND Name IS NOT NULL AND Sex IS NOT NULL
         AND Age IS NOT NULL AND NOT isnan(Age) AND SibSp IS NOT NULL AND Parch IS NOT NULL
         AND Ticket IS NOT NULL AND Fare IS NOT NULL AND NOT isnan(Fare)
         AND Cabin IS NOT NULL AND Embarked IS NOT NULL) AS n_complete
FROM passengers
"""

# Reference SQL: survival count and percentage per class and sex.
SURVIVAL_RATES_SQL = f"""
WITH c AS (
  SELECT Pclass, Sex, COUNT(Survived) AS total,
         CAST(SUM(CASE WHEN Survived = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_survived
  FROM passengers GROUP BY Pclass, Sex)
SELECT Pclass, Sex, total, n_survived,
       {pct_sql('n_survived', 'total')} AS pct_survived
FROM c
"""

# Reference SQL: feature arrays of complete records, categories ranked over them.
ENCODED_FEATURES_SQL = """
WITH k AS (
  SELECT * FROM passengers
  WHERE Survived IS NOT NULL AND Pclass IS NOT NULL AND Sex IS NOT NULL
    AND Age IS NOT NULL AND NOT isnan(Age) AND SibSp IS NOT NULL AND Parch IS NOT NULL
    AND Fare IS NOT NULL AND NOT isnan(Fare) AND Embarked IS NOT NULL),
sx AS (SELECT Sex AS v, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, Sex) - 1 AS i
       FROM k GROUP BY Sex),
em AS (SELECT Embarked AS v, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, Embarked) - 1 AS i
       FROM k GROUP BY Embarked),
nsx AS (SELECT COUNT(*) AS n FROM sx),
nem AS (SELECT COUNT(*) AS n FROM em)
SELECT k.PassengerId, CAST(k.Survived AS DOUBLE) AS label,
       list_concat(
         [CAST(k.Pclass AS DOUBLE)],
         list_transform(range(nsx.n - 1), lambda j: CASE WHEN sx.i = j THEN 1.0 ELSE 0.0 END::DOUBLE),
         [k.Age, CAST(k.SibSp AS DOUBLE), CAST(k.Parch AS DOUBLE), k.Fare],
         list_transform(range(nem.n - 1), lambda j: CASE WHEN em.i = j THEN 1.0 ELSE 0.0 END::DOUBLE)
       ) AS features
FROM k JOIN sx ON k.Sex = sx.v JOIN em ON k.Embarked = em.v, nsx, nem
"""


def passengers_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` records with the smallest ids, all columns unchanged."""
    return preview(read_table(spark, data_dir, TABLE), n, key=KEY)


def passenger_complete_counts(spark: SparkSession, data_dir: str,
                              pattern: str = "passengers*.parquet") -> DataFrame:
    """Rows before and after dropping rows with any missing value.

    Reads every Parquet file under ``data_dir`` matching ``pattern`` as one
    table.
    """
    df = read_parquet(spark, f"{data_dir.rstrip('/')}/{pattern}")
    return row_counts(df)


def passenger_split(spark: SparkSession, data_dir: str, weights=(0.7, 0.3),
                    seed: int = SEED) -> DataFrame:
    """Training or test part per distinct passenger id, from a hash of the id."""
    ids = read_table(spark, data_dir, TABLE).select(KEY).distinct()
    return assign_split(ids, [KEY], weights, seed, output="part")


def titanic_survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival count and percentage per (class, sex); NULL keys form groups."""
    df = read_table(spark, data_dir, TABLE)
    aggs = class_share_columns(col(LABEL), {"survived": 1})
    return df.groupBy("Pclass", "Sex").agg(
        aggs["total"], aggs["n_survived"], aggs["pct_survived"])


def complete(df: DataFrame) -> DataFrame:
    """Records with every used column present (NULLs elsewhere do not matter)."""
    return drop_incomplete(df, USED)


def feature_spec(enc) -> FeatureSpec:
    """Slots: Pclass, Sex slots, Age, SibSp, Parch, Fare, Embarked slots."""
    spec = FeatureSpec().add_numeric("Pclass")
    spec.add_one_hot(enc, "Sex")
    spec.add_numeric("Age", "SibSp", "Parch", "Fare")
    spec.add_one_hot(enc, "Embarked")
    return spec


def titanic_encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature arrays of complete records, categories ranked over all of them."""
    df = complete(read_table(spark, data_dir, TABLE))
    ranks = category_ranks(df, CATEGORIES)
    k = category_totals(ranks, CATEGORIES)
    sex, embarked = (rank_slots(col(f"rank_{c}"), k[c]) for c in ("Sex", "Embarked"))
    return with_ranks(df, ranks, CATEGORIES).select(
        KEY, col(LABEL).cast("double").alias("label"),
        F.concat(assemble(["Pclass"]), sex, assemble(["Age", "SibSp", "Parch", "Fare"]), embarked).alias("features"))


def titanic_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised logistic survival model on all complete records: ``(term, coefficient)``."""
    df = complete(read_table(spark, data_dir, TABLE))
    spec = feature_spec(fit_one_hot(df, CATEGORIES))
    model = classification.fit_logistic(prepare(df, spec, col(LABEL)))
    return classification.logistic_coefficients(spark, model, spec.names)


def fit_survival(df: DataFrame):
    """Split, encode on the training part, fit; returns every complete row scored."""
    data = assign_split(complete(df), [KEY], seed=SEED)
    train = data.filter(F.col("split") == "train")
    spec = feature_spec(fit_one_hot(train, CATEGORIES))
    prepared = prepare(data, spec, col(LABEL), keep=[KEY, "split"])
    model = classification.fit_logistic(prepared.filter(F.col("split") == "train"))
    return classification.classify(model, prepared)


def titanic_split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(split, Survived, n)``: outcome counts in each part of the model's split.

    Uses the complete records and the split of the survival classifier, to
    check that both parts keep the class balance before modelling.
    """
    data = assign_split(complete(read_table(spark, data_dir, TABLE)), [KEY], seed=SEED)
    return data.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("n"))


def titanic_survival_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out outcome counts, shares and accuracy of the survival model."""
    scored = fit_survival(read_table(spark, data_dir, TABLE))
    return evaluation.binary_outcomes(scored.filter(F.col("split") == "test"), positive=1.0)


def titanic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction, class probabilities and raw scores for every held-out record."""
    scored = fit_survival(read_table(spark, data_dir, TABLE))
    return scored.filter(F.col("split") == "test").select(
        KEY, "label", "prediction", "probability", "raw")


PENALTIES = (0.0, 0.001, 0.01, 0.1, 1.0)
FOLDS = 5


def select_model(df: DataFrame, penalties=PENALTIES, folds: int = FOLDS, seed: int = SEED):
    """Choose the survival model's penalty by cross-validation and fit it on all complete records.

    Returns ``(table, model)``.  The table has ``(penalty, n, accuracy, chosen)``,
    a row per penalty; the most accurate is chosen, the larger one of equals.
    Encoding and coefficients for a fold come from the other folds.
    """
    names = [str(k) for k in range(folds)]
    rows = assign_split(complete(df), [KEY], [1.0] * folds, seed, names, "fold").persist(StorageLevel.MEMORY_AND_DISK)

    def grade(fold: str) -> list[int]:
        """Correct predictions in one fold for each penalty."""
        train = rows.filter(F.col("fold") != fold)
        spec = feature_spec(fit_one_hot(train, CATEGORIES))
        known = prepare(train, spec, col(LABEL)).persist(StorageLevel.MEMORY_AND_DISK)
        held_out = prepare(rows.filter(F.col("fold") == fold), spec, col(LABEL))
        try:
            models = [classification.fit_logistic(known, penalty=p) for p in penalties]
            return [classification.classify(m, held_out).filter(F.col("label") == F.col("prediction")).count()
                    for m in models]
        finally:
            known.unpersist()

    try:
        n = rows.count()
        with ThreadPoolExecutor(max_workers=folds) as pool:  # the folds' jobs run side by side
            hits = dict(zip(penalties, map(sum, zip(*pool.map(grade, names)))))
        best = max(penalties, key=lambda p: (hits[p], p))
        spec = feature_spec(fit_one_hot(rows, CATEGORIES))
        model = classification.fit_logistic(prepare(rows, spec, col(LABEL)), penalty=best)
    finally:
        rows.unpersist()
    table = df.sparkSession.createDataFrame(
        [(float(p), n, hits[p] / n if n else None, p == best) for p in penalties],
        "penalty double, n bigint, accuracy double, chosen boolean")
    return table, model


def titanic_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of every penalty, and which is chosen; see :func:`select_model`."""
    return select_model(read_table(spark, data_dir, TABLE))[0]
