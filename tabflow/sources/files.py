"""Batch readers and writers for Parquet and delimited text.

Paths may be any Hadoop filesystem URI (``hdfs://``, ``s3a://``, ``file:``)
and may contain glob patterns; every matching file is read as one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read every Parquet file matching the given paths or glob patterns.

    The schema comes from the files; column pruning and filters reach the
    scan through Catalyst.
    """
    return spark.read.parquet(*paths)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    sep: str = ",",
    null_value: str | None = None,
    header: bool = True,
) -> DataFrame:
    """Read delimited text with a header line.

    Without ``schema`` the column types are inferred from the values, which
    costs an extra pass over the input; pass a schema for large inputs.  With
    a header, a schema's types go to the columns of the same names, whatever
    their order in the file, and its columns are returned.
    Values are kept as written: no trimming, and ``null_value`` (for example
    ``'?'``) is read as NULL only when given.  Empty fields read as NULL.
    """
    reader = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is None:
        reader = reader.option("inferSchema", True)
    elif header:
        declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        names = reader.csv(path).columns  # reads the header line only
        missing = [f.name for f in declared if f.name not in names]
        if missing:
            raise ValueError(f"no column {', '.join(missing)} in the header of {path}")
        found = T.StructType([declared[n] if n in declared.names else T.StructField(n, T.StringType())
                              for n in names])
        quoted = ["`" + name.replace("`", "``") + "`" for name in declared.names]
        return reader.schema(found).csv(path).select(*quoted)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", n_files: int | None = None) -> str:
    """Write ``df`` as delimited text with a header; fails if ``path`` exists.

    Leading and trailing blanks are written as they are, text containing the
    separator or quotes is quoted, and NULL is written as an empty field.
    """
    out = df if n_files is None else df.repartition(n_files)
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def shard(df: DataFrame, n: int = 8) -> DataFrame:
    """Spread rows over ``n`` near-equal partitions without a key.

    Round-robin repartitioning: the assignment ignores row content, so a hot
    value cannot make one shard larger than the others.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return df.repartition(n)


def shard_sizes(df: DataFrame, n: int = 8) -> DataFrame:
    """Rows in each of the ``n`` partitions that :func:`shard` makes: ``(shard, n)``.

    Every shard is listed, an empty one with 0.  Only the rows themselves are
    spread, not their columns, which the count doesn't need.
    """
    counts = (
        shard(df, n).select(F.spark_partition_id().alias("shard"))
        .groupBy("shard")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    all_shards = df.sparkSession.range(n).select(F.col("id").cast("int").alias("shard"))
    return all_shards.join(counts, "shard", "left").select(
        "shard", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet, one file per partition; fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)
    return path
