"""Session-level helpers: shared scratch folders and lineage cuts.

The caller owns the SparkSession.  Operators read settings from it and never
change them, with one exception: in local mode, when no checkpoint folder is
configured, a private one is created so that local runs and tests work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Folder on the shared filesystem that the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    folder).  If neither is set and Spark runs in local mode, a private folder
    is created and registered; on a cluster a missing setting is an error,
    because a machine-local folder would not survive the loss of a node.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tabflow-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError(
        f"Set {_CHECKPOINT_KEY} to a folder on the cluster's shared filesystem"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tabflow-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it from there.

    Used for the prepared input of iterative model fits: the feature
    expressions are computed once, the lineage is cut (a lost executor costs
    a re-read of the checkpoint, not a recomputation), and the estimator
    still caches its own converted vectors because the input is not cached.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch folder and read it back.

    Unlike a checkpoint, a table has a size that Spark knows when it plans a join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, as Spark's own readers see them."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written in this run."""
    folder, fs = hadoop_path(spark, path)
    fs.delete(folder, True)
