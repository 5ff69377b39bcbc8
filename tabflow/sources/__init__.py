"""Batch sources and sinks: Parquet, CSV and keyless sharding."""

from tabflow.sources.files import (
    read_csv,
    read_parquet,
    read_table,
    shard,
    shard_sizes,
    write_csv,
    write_parquet,
)

__all__ = [
    "read_csv",
    "read_parquet",
    "read_table",
    "shard",
    "shard_sizes",
    "write_csv",
    "write_parquet",
]
