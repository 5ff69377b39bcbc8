"""Gym competitor jobs: repetitions model and k-means segments."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions import col
from tabflow.operators import clustering, regression
from tabflow.operators.cleaning import drop_incomplete
from tabflow.operators.features import FeatureSpec, fit_one_hot, prepare
from tabflow.sources import read_table

TABLE = "gym_competitors"
KEY = "competitor_id"
LABEL = "NoOfReps"
# Regressors of the repetitions model.
BODY = ["Age", "Height", "Weight"]
# Columns the segmentation uses; rows missing any are left out.
SEGMENT_COLUMNS = ["Gender", "Age", "Height", "Weight", "NoOfReps"]
K = 3
SWEEP = range(2, 9)
SEED = 42


def body_spec() -> FeatureSpec:
    return FeatureSpec().add_numeric(*BODY)


def fit_reps(df: DataFrame):
    return regression.fit_linear(prepare(drop_incomplete(df, [LABEL, *BODY]), body_spec(), col(LABEL)))


def gym_reps_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(term, coefficient)`` of repetitions on age, height and weight."""
    return regression.coefficients(spark, fit_reps(read_table(spark, data_dir, TABLE)), BODY)


def gym_reps_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted repetitions for every competitor with age, height and weight."""
    df = read_table(spark, data_dir, TABLE)
    model = fit_reps(df)
    rows = prepare(drop_incomplete(df, BODY), body_spec(), keep=[KEY, LABEL])
    return regression.score(model, rows).select(KEY, LABEL, "prediction")


def segment_features(df: DataFrame):
    """Unscaled segment features of complete rows: ``(competitor_id, features)``.

    Gender becomes one slot (1.0 for the more frequent value, as ranked on
    the kept rows), followed by age, height, weight and repetitions.
    Returns the prepared rows and the slot names.
    """
    kept = drop_incomplete(df, SEGMENT_COLUMNS)
    enc = fit_one_hot(kept, ["Gender"])
    spec = FeatureSpec()
    slots = enc.slots("Gender")
    if len(slots) == 1:
        spec.add("Gender", slots[0])
    else:
        spec.add_one_hot(enc, "Gender")
    spec.add_numeric("Age", "Height", "Weight", "NoOfReps")
    return prepare(kept, spec, keep=[KEY]), spec.names


def fit_segments(df: DataFrame, k: int = K):
    prepared, names = segment_features(df)
    model = clustering.fit_kmeans(prepared, k, SEED, key=[KEY])
    return model, clustering.assign(model, prepared), names


def gym_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment (0 to 2) of each competitor: the nearest of three k-means centres."""
    _, clustered, _ = fit_segments(read_table(spark, data_dir, TABLE))
    return clustered.select(KEY, "cluster")


def gym_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competitors per segment."""
    _, clustered, _ = fit_segments(read_table(spark, data_dir, TABLE))
    return clustering.cluster_sizes(clustered)


def gym_cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(cluster, feature, value)``: coordinates of the three segment centres."""
    model, _, names = fit_segments(read_table(spark, data_dir, TABLE))
    return clustering.cluster_centers(spark, model, names)


def gym_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(cluster, feature, n, mean)``: each segment described in the data's own units.

    The mean of every unscaled feature over the competitors assigned to each
    of the three segments, from one grouped aggregate over the assignment.
    """
    _, clustered, names = fit_segments(read_table(spark, data_dir, TABLE))
    values = vector_to_array(F.col("features"))
    means = clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(values[i]).alias(f"m{i}") for i in range(len(names))])
    rows = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(f"m{i}").alias("mean"))
                     for i, name in enumerate(names)])
    return means.select("cluster", "n", F.inline(rows)).select("cluster", "feature", "n", "mean")


def sweep(df: DataFrame, ks=SWEEP):
    """Fit k-means for every k over features prepared once; ``(sizes, centres)``."""
    prepared, names = segment_features(df)
    return clustering.sweep_k(prepared, ks, SEED, names, key=[KEY])


def gym_segments_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(k, cluster, n, silhouette)`` for k = 2 to 8."""
    sizes, _ = sweep(read_table(spark, data_dir, TABLE))
    return sizes


def gym_sweep_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(k, cluster, feature, value)``: centres of every fit of the sweep."""
    _, centres = sweep(read_table(spark, data_dir, TABLE))
    return centres
