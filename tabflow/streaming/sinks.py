"""Streaming sinks: whole results, on display or kept as files, and exactly-once Parquet landing.

Every query takes a checkpoint location on the shared filesystem.  The
checkpoint records which files each micro-batch consumed and the running
aggregate state, so a stopped or failed query resumes where it left off and
counts every file exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence
from threading import Thread
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabflow.session import discard, hadoop_path

DEFAULT_TRIGGER = "3 seconds"


def publish(
    sdf: DataFrame,
    checkpoint: str,
    sink: str = "console",
    every: str | None = DEFAULT_TRIGGER,
    query_name: str | None = None,
    available_now: bool = False,
    options: dict | None = None,
    result_path: str | None = None,
) -> StreamingQuery:
    """Start emitting the whole aggregate result on each trigger with new data.

    Complete output mode: the result of a global aggregate is one row, so
    the state stays one row however long the stream runs and needs no
    watermark.  With ``result_path`` the result is kept there as Parquet instead
    of going to ``sink``, and :func:`read_result` gives the latest one at any time,
    also while the query is stopped or has restarted without new data.
    ``available_now=True`` processes what is present and stops
    (for scheduled catch-up runs); otherwise the query fires every
    ``every``.  Returns the running query; failures surface from
    ``awaitTermination`` or :func:`drain`.
    """
    writer = sdf.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(_result_writer(result_path)) if result_path else writer.format(sink)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def _result_writer(path: str):
    """Writes each batch's result to a folder of its own under ``path``.

    A folder counts once it is complete, so a reader never sees half a result and a
    batch that runs again after a failure changes nothing.  Of the folders of this run
    the last two stay, the older one for those who still read it.
    """
    written: list[str] = []

    def write(result: DataFrame, batch: int) -> None:
        target = f"{path.rstrip('/')}/result-{batch:012d}-{uuid4().hex}"
        result.write.mode("errorifexists").parquet(target)
        written.append(target)
        if len(written) > 2:
            discard(result.sparkSession, written.pop(0))

    return write


def read_result(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete result that :func:`publish` has kept under ``path``; None before the first."""
    done, fs = hadoop_path(spark, f"{path.rstrip('/')}/result-*/_SUCCESS")
    complete = sorted(str(f.getPath().getParent()) for f in fs.globStatus(done) or [])
    return spark.read.parquet(complete[-1]) if complete else None


def land_parquet(
    sdf: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append each micro-batch to the Parquet table at ``path``.

    The file sink writes a commit log next to the data; readers of ``path``
    see only committed batches, so a batch re-run after a failure is never
    seen twice and no input file is lost or landed twice.
    """
    writer = (sdf.writeStream.outputMode("append").format("parquet").partitionBy(*partition_by)
              .option("path", path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def drain(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait until the query has consumed all input present, then stop it.

    Raises the stream's failure, if any, to the caller, and ``TimeoutError``
    if input is left after ``timeout_s`` seconds.
    """
    failure: list[Exception] = []

    def process() -> None:
        try:
            query.processAllAvailable()
        except Exception as exc:  # the stream's own failure is reported below
            failure.append(exc)

    waiting = Thread(target=process, daemon=True)
    waiting.start()
    waiting.join(timeout_s)
    late = waiting.is_alive()
    exc = query.exception() or (failure[0] if failure and query.isActive else None)
    query.stop()
    if late and exc is None:
        raise TimeoutError(f"stream {query.name or query.id} had input left after {timeout_s} s")
    if exc is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {exc}")
    return query
