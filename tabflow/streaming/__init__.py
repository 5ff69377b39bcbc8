"""Structured Streaming over folders of arriving files.

- :func:`stream_json` / :func:`stream_parquet`: watch a folder (or glob) and
  read new files with a declared schema.
- :func:`conform`: hold a stream to declared field names and types.
- :func:`running_count`, and :func:`tabflow.operators.profiling.class_shares`
  unchanged: running aggregates whose state is one row.
- :func:`publish`: emit the whole result on every trigger with new data, on
  display or kept as files; :func:`read_result`: the latest one kept.
- :func:`land_parquet`: append each micro-batch to a Parquet table,
  exactly once per file across restarts.
"""

from tabflow.streaming.sinks import drain, land_parquet, publish, read_result
from tabflow.streaming.sources import conform, running_count, stream_json, stream_parquet

__all__ = [
    "conform",
    "drain",
    "land_parquet",
    "publish",
    "read_result",
    "running_count",
    "stream_json",
    "stream_parquet",
]
