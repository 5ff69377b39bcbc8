"""Flower species jobs: a depth-3 tree and a multinomial logistic model.

Species are numbered by falling frequency on the training part (ties by
text), and that numbering orders the probability and raw-score arrays.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions import col
from tabflow.operators import classification, evaluation
from tabflow.operators.cleaning import drop_incomplete
from tabflow.operators.features import FeatureSpec, assign_split, fit_one_hot, prepare
from tabflow.sources import read_table

TABLE = "flowers"
KEY = "Id"
LABEL = "Species"
MEASUREMENTS = ["SepalLengthCm", "SepalWidthCm", "PetalLengthCm", "PetalWidthCm"]
TREE_DEPTH = 3
SEED = 42


def spec() -> FeatureSpec:
    return FeatureSpec().add_numeric(*MEASUREMENTS)


def kept(df: DataFrame) -> DataFrame:
    """Flowers with all four measurements and a species."""
    return drop_incomplete(df, [*MEASUREMENTS, LABEL])


def prepared(df: DataFrame):
    """Split and number the species on train; returns ``(rows, species names)``.

    ``rows`` carries ``Id``, ``Species``, ``split``, a double ``label`` (the
    species number) and ``features``.
    """
    data = assign_split(kept(df), [KEY], seed=SEED)
    enc = fit_one_hot(data.filter(F.col("split") == "train"), [LABEL], drop_last=False)
    names = enc.vocab[LABEL]
    rows = prepare(data, spec(), enc.index(LABEL), keep=[KEY, LABEL, "split"])
    return rows, names


def _species(names, c):
    return F.element_at(F.array(*[F.lit(n) for n in names]), c.cast("int") + 1)


def tree_scored(df: DataFrame):
    rows, names = prepared(df)
    model = classification.fit_tree(rows.filter(F.col("split") == "train"), TREE_DEPTH, SEED, key=[KEY])
    return model, classification.classify(model, rows), names


def logistic_scored(df: DataFrame):
    rows, names = prepared(df)
    model = classification.fit_logistic(rows.filter(F.col("split") == "train"),
                                        family="multinomial")
    return classification.classify(model, rows)


def iris_tree_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(split, n, accuracy)`` of the depth-3 tree on both parts."""
    _, scored, _ = tree_scored(read_table(spark, data_dir, TABLE))
    return evaluation.accuracy_by(scored, "split")


def iris_logistic_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(split, n, accuracy)`` of the multinomial logistic model on both parts."""
    return evaluation.accuracy_by(logistic_scored(read_table(spark, data_dir, TABLE)), "split")


def iris_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ``(model, n, accuracy)`` of both models on one shared split.

    The training part is cached for the two independent fits, which run as
    concurrent Spark jobs over it.
    """
    from concurrent.futures import ThreadPoolExecutor

    rows, _ = prepared(read_table(spark, data_dir, TABLE))
    train = rows.filter(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=2) as pool:
            tree = pool.submit(classification.fit_tree, train, TREE_DEPTH, SEED, key=[KEY])
            logit = pool.submit(classification.fit_logistic, train, family="multinomial")
            models = {"tree": tree.result(), "logistic": logit.result()}
    finally:
        train.unpersist()
    test = rows.filter(F.col("split") == "test")
    parts = [classification.evaluate(m, test).select(F.lit(name).alias("model"), "n", "accuracy")
             for name, m in models.items()]
    return reduce(DataFrame.unionByName, parts)


def iris_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per held-out flower: predicted species, class probabilities and leaf counts."""
    _, scored, names = tree_scored(read_table(spark, data_dir, TABLE))
    return scored.filter(F.col("split") == "test").select(
        KEY, LABEL, _species(names, F.col("prediction")).alias("prediction"),
        "probability", "raw")


def iris_tree_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(leaf, rule, prediction, n)`` of the tree applied to every kept flower."""
    df = read_table(spark, data_dir, TABLE)
    model, _, names = tree_scored(df)
    return classification.tree_segments(
        model, kept(df), MEASUREMENTS, [col(c) for c in MEASUREMENTS], names)
