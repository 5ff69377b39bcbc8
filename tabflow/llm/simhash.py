"""Near-duplicate documents by SimHash and a Gray-ordered hierarchical index.

A document's 64-bit fingerprint has a bit set where over half of its word
shingles' hashes have it set.  Fingerprints that differ in few bits link their
documents, and linked documents form a group.

The upper nodes of the index are shared masked bit patterns: the fingerprint is
cut into six blocks, and two fingerprints with at most four differing bits agree on
at least two of them, so they meet in one of the fifteen nodes that hold a
fingerprint.  Within a node, fingerprints are sorted by Gray rank, which puts those
that share bits side by side, and neighbours are joined two by two into ever larger
groups, each known by the bits that all its members share.  The search goes down
from the largest groups and leaves out two groups with all they hold as soon as
their common bits differ too often.  A node with many members is split into tiles
that cover all its pairs, so no task gets a whole hot node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tabflow.llm.components import connected_components
from tabflow.session import materialize, stored
from tabflow.sources import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

BLOCKS = (11, 11, 11, 11, 10, 10)  # bits, from the lowest
TILE = 2048  # members of a node above which it is split
_CHUNK = 1 << 16  # shingles whose bits are counted at a time
_PAIRS = 1 << 16  # pairs of groups that are compared at a time


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as a signed 64-bit integer; zero if it has no word.

    Words are runs of anything but ASCII white space, with A-Z lower-cased;
    fewer than ``words`` of them form one shingle.  Repeated shingles count
    each time.
    """
    tokens = text.encode().lower().split() if text else []
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(tokens) - words + 1)
    starts, ends = starts[:last], ends[min(words, len(tokens)) - 1:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, last, _CHUNK):
        hashes = np.array(
            [digest(joined[a:b], SEED)
             for a, b in zip(starts[k:k + _CHUNK].tolist(), ends[k:k + _CHUNK].tolist())], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > last, bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Column of :func:`fingerprint`."""

    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return F.pandas_udf(prints, LongType())(text)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each bit pattern in the Gray code's order, where neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Level(NamedTuple):
    """Groups of one height in the index: where each begins, the bits all members have, those any has, its halves."""

    begin: np.ndarray
    ones: np.ndarray
    ever: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _index(prints: np.ndarray, heads: np.ndarray) -> list[_Level]:
    """Join neighbours two by two until each node, which begins at one of ``heads``, is one group."""
    at = np.arange(len(prints))
    levels = [_Level(at, prints, prints, at, at)]
    while len(heads) < len(levels[-1].begin):
        below = levels[-1]
        ends = np.append(heads[1:], len(below.begin))
        groups = (ends - heads + 1) // 2
        above = np.cumsum(groups) - groups
        first = np.repeat(heads - 2 * above, groups) + 2 * np.arange(groups.sum())
        last = np.minimum(first + 1, np.repeat(ends - 1, groups))
        levels.append(_Level(below.begin[first], below.ones[first] & below.ones[last],
                             below.ever[first] | below.ever[last], first, last))
        heads = above
    return levels


def _may_link(level: _Level, a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether the bits that each of two groups has in common leave room for members within ``max_bits``."""
    mixed = (level.ones[a] ^ level.ever[a]) | (level.ones[b] ^ level.ever[b])
    return np.bitwise_count((level.ones[a] ^ level.ones[b]) & ~mixed) <= max_bits


def _join(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest index that each item reaches once the links ``i``-``j`` are added to ``roots``."""
    while len(i):
        a, b = roots[i], roots[j]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (further := roots[roots])).any():
            roots = further
        apart = roots[i] != roots[j]
        i, j = i[apart], j[apart]
    return roots


def _node_links(nodes: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is within ``max_bits`` inside each node, at most one per member.

    Pairs of groups are followed from the top of the index down to single
    fingerprints.  On the way groups have ever more bits in common, so their
    differences add up, and a pair with too many is left with all it holds; so is
    one whose members are connected already.  Neighbours go first, which connects
    dense groups early.
    """
    order = np.lexsort((gray_rank(prints), nodes))
    nodes, prints = nodes[order], prints[order]
    heads = np.flatnonzero(np.concatenate(([True], nodes[1:] != nodes[:-1])))
    levels = _index(prints, heads)
    roots, tops = np.arange(len(prints)), np.arange(len(heads))
    todo = [(len(levels) - 1, tops, tops)]
    while todo:
        height, a, b = todo.pop()
        if len(a) > _PAIRS:
            todo.append((height, a[_PAIRS:], b[_PAIRS:]))
            a, b = a[:_PAIRS], b[:_PAIRS]
        level = levels[height]
        least, most = np.minimum.reduceat(roots, level.begin), np.maximum.reduceat(roots, level.begin)
        going = np.flatnonzero(np.minimum(least[a], least[b]) != np.maximum(most[a], most[b]))
        going = going[_may_link(level, a[going], b[going], max_bits)]
        a, b = a[going], b[going]
        if not len(a):
            continue
        if not height:
            roots = _join(roots, a, b)
            continue
        two_a, two_b, apart = level.first[a] != level.last[a], level.first[b] != level.last[b], a != b
        x = np.concatenate((level.first[a], level.first[a[two_b]], level.last[a[two_a & apart]],
                            level.last[a[two_a & two_b]]))
        y = np.concatenate((level.first[b], level.last[b[two_b]], level.first[b[two_a & apart]],
                            level.last[b[two_a & two_b]]))
        own = x == y
        todo += [(height - 1, x[~own], y[~own]), (height - 1, x[own], y[own])]
    linked = np.flatnonzero(roots != np.arange(len(prints)))
    return prints[linked], prints[roots[linked]]


def _members(prints: DataFrame) -> DataFrame:
    """``(node, print)``: every upper node that holds a fingerprint, hot nodes as tiles."""
    masks, at = [], 0
    for bits in BLOCKS:
        masks.append(((1 << bits) - 1) << at)
        at += bits
    shared = [a | b for a, b in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in shared]
    nodes = prints.select("print", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)
    ])).alias("node"))
    hot = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > TILE)
    parts = F.ceil(F.col("members") / TILE).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    return (
        nodes.join(hot, "node", "left")
        .withColumn("parts", F.coalesce(parts, F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(F.when(F.col("parts") == 1, F.col("node")).otherwise(
            F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other"))).alias("node"), "print")
    )


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Connect distinct fingerprints (column ``print``) that differ in at most ``max_bits`` bits.

    Returns ``(a, b)`` with just enough links to reach every connected
    fingerprint: at most one per member of an index node.
    """
    if not 0 <= max_bits <= len(BLOCKS) - 2:
        raise ValueError(f"max_bits must be from 0 to {len(BLOCKS) - 2}")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, members = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            nodes = np.concatenate((nodes, batch.column(0).to_numpy()))
            members = np.concatenate((members, batch.column(1).to_numpy().view(np.uint64)))
            if not len(nodes):
                continue
            whole = int(np.searchsorted(nodes, nodes[-1]))  # the last node may go on in the next batch
            yield found(nodes[:whole], members[:whole])
            nodes, members = nodes[whole:], members[whole:]
        yield found(nodes, members)

    def found(nodes: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
        pair = _node_links(nodes, members, max_bits) if len(nodes) else (members, members)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in pair], ["a", "b"])

    return (
        _members(prints).repartition("node").sortWithinPartitions("node")
        .mapInArrow(links, "a long, b long")
    )


def print_roots(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(print, root)`` for each distinct fingerprint that links to another one."""
    return connected_components(link_fingerprints(prints, max_bits)).withColumnsRenamed(
        {"node": "print"})


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group of every document: ``(doc_id, print, component_id)``.

    ``component_id`` is the smallest id that can be reached over links.  Texts
    without a word, NULL included, have the fingerprint zero and link like any
    other.  A NULL id is grouped but never names a group.  Repeated rows each
    give a row; an empty table gives none.
    """
    prints = materialize(docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), fingerprints(F.col(f"`{text}`"), words).alias("print")))
    first = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = materialize(print_roots(first.select("print"), max_bits))
    names = (
        first.join(roots, "print").groupBy("root").agg(F.min("first_id").alias("root_id"))
    )
    # Written out, so that the last join shuffles both sides and Spark can split a print that
    # many documents share.
    groups = materialize(
        first.join(roots.join(names, "root"), "print", "left")
        .select("print", F.coalesce("root_id", "first_id").alias("component_id"))
    )
    return prints.join(groups, "print").select("doc_id", "print", "component_id")


def keep_one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                       doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Columns are unchanged.  Of repeated rows one stays; a document without an id
    stays only if its whole group has none.
    """
    key = F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`"))
    prints = materialize(docs.select(
        F.struct(F.col(f"`{doc_id}`").isNull().alias("no_id"), F.col(f"`{doc_id}`").alias("id"),
                 key.alias("key")).alias("row"),
        fingerprints(F.col(f"`{text}`"), words).alias("print")))
    counted = prints.groupBy("print", "row").agg(F.count(F.lit(1)).alias("n"))
    first = materialize(counted.groupBy("print").agg(F.min(F.struct("row", "n")).alias("first")))
    roots = print_roots(first.select("print"), max_bits)
    kept = (
        first.join(roots, "print", "left")
        .groupBy(F.coalesce("root", "print").alias("root")).agg(F.min("first").alias("first"))
        .select(F.col("first.row.key").alias("_kept_key"), (F.col("first.n") > 1).alias("_repeated"))
    )
    columns = [F.col(f"`{c}`") for c in docs.columns]
    # Only rows that are repeated move to find one of each.
    staying = docs.withColumn("_key", key).join(stored(kept, "kept-rows"), F.col("_key") == F.col("_kept_key"))
    return staying.where("not _repeated").select(*columns).union(
        _one_of_each(staying.where("_repeated").drop("_kept_key", "_repeated"), "_key").select(*columns))


def _one_of_each(docs: DataFrame, key: str) -> DataFrame:
    """One row for each value of ``key``."""
    values = [F.col(f"`{c}`") for c in docs.columns if c != key]
    return docs.groupBy(key).agg(F.first(F.struct(*values)).alias("_row")).select("_row.*", key)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: ``(doc_id, fingerprint, component_id)``.

    The fingerprint is written as 16 hexadecimal digits.
    """
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
