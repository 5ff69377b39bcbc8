"""Near-equal shards that keep copies of a text together.

Documents with equal text form an atomic group.  The groups are put in the order
of a hash of their text, and the order is cut into contiguous shards so that the
largest shard is as small as possible: a binary search finds the smallest
capacity for which filling shard after shard up to it suffices.

The group sizes are never gathered.  The Spark driver sees the order as a bounded
number of cells, each the total of a hash range.  For a capacity, cutting at cell
edges only gives an upper bound and cutting anywhere inside a cell a lower bound;
the cells in which the two disagree are split more finely until the bounds meet,
which makes the capacity exact.  The number of cells follows the number of
shards, not the data.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.numbering import number_rows
from tabflow.session import materialize
from tabflow.sources import read_table

ROW_OVERHEAD = 16  # bytes a document takes besides its text
FIRST_BITS = 14  # hash bits of the first cells
SPLIT_BITS = 6  # further bits each time a cell is split


class Cuts(NamedTuple):
    """Shard limits: texts with a shard of their own, and the first hash of every other shard."""

    alone: list[int]
    firsts: list[int]
    capacity: int


class Cells(NamedTuple):
    """Contiguous ranges of the hash order: first hash, hash bits, bytes, groups, largest group."""

    first: np.ndarray
    bits: np.ndarray
    size: np.ndarray
    groups: np.ndarray
    largest: np.ndarray


def _cells(groups: DataFrame, bits: int, within: tuple[int, list[int]] | None = None) -> Cells:
    """Totals of the hash ranges that share their first ``bits`` bits."""
    if within:
        groups = groups.where(F.shiftright("hash", 64 - within[0]).isin(within[1]))
    rows = (
        groups.groupBy(F.shiftright("hash", 64 - bits).alias("cell"))
        .agg(F.sum("size"), F.count(F.lit(1)), F.max("size"))
        .collect()
    )
    found = np.array([tuple(r) for r in rows], dtype=np.int64).reshape(-1, 4)
    return Cells(found[:, 0] << (64 - bits), np.full(len(found), bits), *found[:, 1:].T)


def _fill(ends: np.ndarray, sizes: np.ndarray, whole: np.ndarray, shards: int, capacity: int
          ) -> tuple[list[float], list[float]]:
    """Where shards filled to ``capacity`` end: cut at cell edges only, and cut inside cells too.

    Positions are bytes from the start.  ``whole`` marks cells of one group,
    which are never cut.
    """
    starts = ends - sizes
    edges, inside = [], []
    at = free = 0
    for _ in range(shards):
        k = np.searchsorted(ends, at + capacity, side="right")
        at = int(ends[k - 1]) if k else 0
        edges.append(at)
        k = np.searchsorted(ends, free + capacity, side="right")
        if k == len(ends):
            free = int(ends[-1])
        else:
            free = int(starts[k]) if whole[k] else free + capacity
        inside.append(free)
    return edges, inside


def _least(feasible, low: int, high: int) -> int:
    """The smallest capacity in ``[low, high]`` that is feasible; ``high`` must be."""
    while low < high:
        middle = (low + high) // 2
        if feasible(middle):
            high = middle
        else:
            low = middle + 1
    return low


def minimax_cuts(groups: DataFrame, shards: int) -> Cuts:
    """Cut groups ``(hash, size)`` in hash order into ``shards`` runs whose largest is smallest.

    A group larger than an equal share gets a shard of its own first, so that it
    doesn't raise the capacity of the others.  ``groups`` is read several times.
    """
    heavy = groups.orderBy(F.desc("size"), "hash").limit(shards).collect()
    left = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    alone: list[int] = []
    for row in heavy:
        if shards - len(alone) < 2 or row["size"] * (shards - len(alone)) <= left:
            break
        alone.append(row["hash"])
        left -= row["size"]
    if not left:
        return Cuts(alone, [], 0)
    if alone:
        groups = groups.where(~F.col("hash").isin(alone))
    runs = shards - len(alone)
    cells = _cells(groups, FIRST_BITS)
    while True:
        order = np.argsort(cells.first)
        cells = Cells(*(x[order] for x in cells))
        ends, whole = np.cumsum(cells.size), cells.groups == 1
        total = int(ends[-1])
        floor = max(int(cells.largest.max()), -(-total // runs))
        high = _least(lambda c: _fill(ends, cells.size, whole, runs, c)[0][-1] == total, floor, total)
        low = _least(lambda c: _fill(ends, cells.size, whole, runs, c)[1][-1] == total, floor, high)
        if low == high:
            break
        # Any true cut lies between the edge cut at the low and the free cut at the high bound.
        nearest = np.array(_fill(ends, cells.size, whole, runs, low)[0])
        furthest = np.array(_fill(ends, cells.size, whole, runs, high)[1])
        starts = ends - cells.size
        touched = ((starts[:, None] <= furthest) & (ends[:, None] >= nearest)).any(axis=1)
        doubtful = ~whole & (touched | (cells.size > low))
        parts = [Cells(*(x[~doubtful] for x in cells))]
        for bits in np.unique(cells.bits[doubtful]):
            firsts = cells.first[doubtful & (cells.bits == bits)] >> (64 - int(bits))
            parts.append(_cells(groups, min(64, int(bits) + SPLIT_BITS), (int(bits), firsts.tolist())))
        cells = Cells(*(np.concatenate(x) for x in zip(*parts)))
    edges = _fill(ends, cells.size, whole, runs, high)[0]
    opened = np.searchsorted(ends, edges, side="right")
    return Cuts(alone, [int(cells.first[k]) for k in opened if k < len(ends)], high)


def shard_of(cuts: Cuts, hashes: Column) -> Column:
    """Shard number of a text hash: runs of the order first, then the texts that stand alone."""
    run = reduce(add, [(hashes >= F.lit(first)).cast("int") for first in cuts.firsts], F.lit(0))
    for k, alone in enumerate(cuts.alone):
        run = F.when(hashes == F.lit(alone), F.lit(len(cuts.firsts) + 1 + k)).otherwise(run)
    return run


def assign_shards(docs: DataFrame, shards: int = 40, doc_id: str = "doc_id", text: str = "text"
                  ) -> tuple[DataFrame, Cuts]:
    """Place every document: ``(doc_id, size, text_crc32, shard, slot)``, and the cuts used.

    ``size`` is the text's UTF-8 bytes plus a fixed overhead; ``slot`` counts from
    0 within the shard.  Equal texts share a shard; a NULL text counts as
    empty.  Repeated rows each get their own slot.  An empty table gives no rows.  To write the texts themselves,
    apply :func:`shard_of` to ``xxhash64`` of the text with the cuts returned here.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    sized = materialize(docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"),
        (F.octet_length(body) + F.lit(ROW_OVERHEAD)).cast("bigint").alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        F.xxhash64(body).alias("hash"),
    ))
    groups = sized.groupBy("hash").agg(F.sum("size").alias("size")).persist()
    cuts = minimax_cuts(groups, shards)
    groups.unpersist()
    placed = sized.withColumn("shard", shard_of(cuts, F.col("hash")).cast("int"))
    numbered = number_rows(placed, ["shard"], ["doc_id", "hash"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot"), cuts


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes.

    Returns ``(doc_id, size, text_crc32, law, shard, slot, grown_shard)``.  The
    sizes decide (``law`` is ``bytes``), so ``grown_shard``, the place with one
    more shard, is NULL: it is only stable for shards chosen by key.
    """
    placed, _ = assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
