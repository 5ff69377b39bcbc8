"""SQL over DataFrames bound by name, row numbering that scales with the groups, and repeatable layouts."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.functions import col, key_hash
from tabflow.session import materialize


def sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run ``query`` over the given DataFrames.

    Tables are referenced as ``{name}`` placeholders, which binds them to
    this query only; a query written with bare table names instead finds
    the tables as temporary views, which are gone again afterwards (a view
    of the caller's with the same name comes back).  Column
    and table names resolve case-insensitively.  A streaming DataFrame
    gives a streaming result.
    """
    if any("{" + name + "}" in query for name in tables):
        return spark.sql(query, **tables)
    views = {t.name.lower() for t in spark.catalog.listTables() if t.isTemporary}
    hidden = {name: spark.table(name) for name in tables if name.lower() in views}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(query)
    finally:  # the result no longer needs the views once the query is analysed
        for name in tables:
            if name in hidden:
                hidden[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def in_key_order(df: DataFrame, key: Sequence[str], rows_per_task: int = 1 << 17) -> DataFrame:
    """The rows of ``df`` in partitions and an order that depend on nothing but the rows.

    Fits that draw samples from each partition, or start from its first rows, then
    give the same model however the input was laid out.  The rows go by a hash of
    ``key``, which also mixes them, so no task gets a run of similar ones; rows that
    agree in the key should be alike.
    """
    n = max(1, ceil(df.count() / rows_per_task))
    return df.repartition(n, *[col(k) for k in key]).sortWithinPartitions(key_hash(key, 0), *[col(k) for k in key])


def number_within(df: DataFrame, group: str, order: Sequence[Column], name: str = "idx",
                  slices: int | None = None, dtype: str = "int") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... per value of ``group`` in the given order.

    The order must be total within a group (no two rows tie on it).  A
    window partitioned by ``group`` alone would number each group inside
    one task, however many rows it holds.  Instead the rows are
    range-partitioned on ``(group, order)`` into ``slices`` contiguous
    slices (default: the shuffle partition count) and sorted within each,
    so a row's position in its slice (``monotonically_increasing_id``:
    slice in the upper bits, position in the lower 33) gives its number
    once the group's first position in the slice and the sizes of its
    earlier slices are known.  Positions are written once to the
    checkpoint folder, so every pass sees the same ones.  They are joined
    with the per-slice group sizes, at most ``slices + groups - 1`` rows,
    which Spark broadcasts where they are few; then the numbered rows are
    not shuffled again.
    """
    spark = df.sparkSession
    if slices is None:
        setting = spark.conf.get("spark.sql.shuffle.partitions")
        slices = int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism
    keys = [F.col(group), *order]
    positioned = materialize(
        df.repartitionByRange(max(1, slices), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_slice", F.shiftright(F.col("_pos"), 33))
    )
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (
        positioned.groupBy("_slice", group)
        .agg(F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first"))
        .withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
        .drop("_size")
    )
    return (
        positioned.join(offsets, ["_slice", group])
        .withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast(dtype))
        .drop("_slice", "_pos", "_first", "_offset")
    )
