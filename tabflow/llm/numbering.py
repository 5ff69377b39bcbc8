"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, groups: Sequence[str], key: Sequence[str], name: str,
                order: Sequence[Column] = (), buckets: int = 64) -> DataFrame:
    """Add ``name`` (long): 0, 1, 2, ... within each combination of ``groups``.

    A window over the group alone would sort a hot group in one task.  Here a
    hash of ``key`` deals each group over ``buckets`` buckets; rows are numbered
    within their bucket and moved up by the sizes of the group's earlier buckets,
    so one group is at most a ``buckets``-th of a task's usual share.  Rows that
    agree in ``key`` and ``order`` are interchangeable and get adjacent numbers.

    ``df`` must give the same rows each time it is read (a table or a
    checkpoint), because it is read twice.
    """
    groups = list(groups)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))
    within = Window.partitionBy(*groups, "_bucket").orderBy(*(order or [F.col(k) for k in key]))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_start", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .drop("_rows")
    )
    return (
        dealt.withColumn("_place", F.row_number().over(within))
        .join(starts, [*groups, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_place") - F.lit(1))
        .drop("_bucket", "_place", "_start")
    )
