"""Streaming file sources with declared schemas, and running aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions import col


# Spark skips files whose timestamp lies further than this behind the newest file seen (by default
# a week), so a file that arrives late or keeps an old timestamp would be lost.
MAX_FILE_AGE = "36500d"


def _reader(spark: SparkSession, schema: T.StructType, max_files: int | None):
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader


def stream_json(spark: SparkSession, path: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """JSON-lines files arriving under ``path`` (a folder or glob), read as a stream.

    Only the declared fields are read; other fields are ignored.  A value
    that does not convert to its declared type reads as NULL, and a broken
    line reads as a row of NULLs (permissive mode), so one bad record never
    stops the stream.  ``max_files`` bounds the files taken per micro-batch.
    """
    return (_reader(spark, schema, max_files)
            .option("mode", "PERMISSIVE")
            .json(path))


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or glob), read as a stream."""
    return _reader(spark, schema, max_files).parquet(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Hold a (streaming) DataFrame to the declared field names, order and types.

    Missing fields become NULL; values that do not convert become NULL
    (``try_cast``) instead of failing the stream.
    """
    out = []
    for f in schema.fields:
        if f.name in df.columns:
            out.append(col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out)


def running_count(df: DataFrame, column: str, alias: str = "total") -> DataFrame:
    """Count of non-NULL values of ``column`` over everything seen so far."""
    return df.agg(F.count(col(column)).alias(alias))
