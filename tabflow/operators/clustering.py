"""Euclidean k-means on ``pyspark.ml``: assignment, centres, sizes, silhouette."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.relational import in_key_order


def fit_kmeans(df: DataFrame, k: int, seed: int = 42, max_iter: int = 1000,
               key: Sequence[str] = ()) -> KMeansModel:
    """k-means (k-means|| initialisation) on the unscaled ``features`` vectors.

    The first centres are drawn from each partition.  With ``key``, the columns that
    identify a row, they and the segments are the same however ``df`` is laid out.
    Stops when no centre moves any more by a noticeable distance.  The estimator
    caches its own vectors for the iterations unless ``df`` is cached.  A fit
    that uses up ``max_iter`` raises ``RuntimeError``.
    """
    km = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                predictionCol="cluster")
    model = km.fit(in_key_order(df, key) if key else df)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means has not converged in {max_iter} iterations")
    return model


def assign(model: KMeansModel, df: DataFrame) -> DataFrame:
    """Adds ``cluster``: the number of the nearest centre."""
    out = model.setFeaturesCol("features").setPredictionCol("cluster").transform(df)
    return out.withColumn("cluster", F.col("cluster").cast("int"))


def cluster_centers(spark: SparkSession, model: KMeansModel, names: Sequence[str]) -> DataFrame:
    """``(cluster, feature, value)``: the fitted centres as a table."""
    rows = [(c, names[i], float(v))
            for c, centre in enumerate(model.clusterCenters()) for i, v in enumerate(centre)]
    return spark.createDataFrame(rows, "cluster int, feature string, value double")


def cluster_sizes(clustered: DataFrame) -> DataFrame:
    """``(cluster, n)``: rows per cluster, for clusters holding at least one row."""
    return clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))


def silhouette(clustered: DataFrame, n_clusters: int | None = None) -> float | None:
    """Mean silhouette on squared Euclidean distance; ``None`` for one cluster.

    Spark computes it in linear time from per-cluster sums rather than from
    all pairs of rows.  Pass ``n_clusters`` (non-empty clusters) when it is
    known to skip the pass that counts them.
    """
    if n_clusters is None:
        n_clusters = clustered.select("cluster").distinct().limit(2).count()
    if n_clusters < 2:
        return None
    return ClusteringEvaluator(featuresCol="features", predictionCol="cluster",
                               metricName="silhouette",
                               distanceMeasure="squaredEuclidean").evaluate(clustered)


def _sweep_one(df: DataFrame, k: int, seed: int, names: Sequence[str] | None):
    model = fit_kmeans(df, k, seed)
    clustered = assign(model, df)
    counts = cluster_sizes(clustered).collect()
    sil = silhouette(clustered, n_clusters=len(counts))
    sizes = [(k, int(r.cluster), int(r.n), sil) for r in counts]
    centres = [(k, c, names[i] if names else str(i), float(v))
               for c, centre in enumerate(model.clusterCenters()) for i, v in enumerate(centre)]
    return sizes, centres


def sweep_k(df: DataFrame, ks: Iterable[int] = range(2, 9), seed: int = 42,
            names: Sequence[str] | None = None, parallelism: int = 4, key: Sequence[str] = ()):
    """Fit k-means for each ``k`` over one prepared input.

    ``df`` is cached once, in the order of ``key`` if that is given (see
    :func:`fit_kmeans`), shared by all fits and released afterwards.  The
    fits are independent, so up to ``parallelism`` of them run as concurrent
    Spark jobs.  Returns ``(sizes, centres)``:
    ``(k, cluster, n, silhouette)`` and ``(k, cluster, feature, value)``.
    Only model-sized values (centres, counts, one silhouette per k) are
    gathered on the Spark driver.
    """
    from concurrent.futures import ThreadPoolExecutor

    spark = df.sparkSession
    ks = list(ks)
    df = (in_key_order(df, key) if key else df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(ks)))) as pool:
            results = list(pool.map(lambda k: _sweep_one(df, k, seed, names), ks))
    finally:
        df.unpersist()
    size_rows = [r for sizes, _ in results for r in sizes]
    centre_rows = [r for _, centres in results for r in centres]
    sizes = spark.createDataFrame(size_rows, "k int, cluster int, n bigint, silhouette double")
    centres = spark.createDataFrame(centre_rows, "k int, cluster int, feature string, value double")
    return sizes, centres
