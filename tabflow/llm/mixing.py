"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source is cut into blocks of documents by a hash, and each source's target
in words becomes an exact quota of blocks.  The quotas are split among the output
shards by a binary tree: at every node, the blocks of the left half are drawn
without replacement from those of the node, so each shard gets a random sample
of the whole mix while the totals stay exact.  A shard then takes its quota from
each source's permuted blocks, which are disjoint between shards, and shuffles
its documents locally.

Only block totals reach the Spark driver: one row per source and block, so their
number is bounded by the sources, which the caller gives weights for.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.session import materialize
from tabflow.sources import read_table

BLOCKS = 512  # blocks of a source
SHARDS = 64  # output shards of a mix
TASK_WORDS = 50_000_000  # words that one task writes
MAX_REPEATS = 2
SEED = 20


class Mix(NamedTuple):
    """A mix: rows ``(source, block, shard, copy)``, and each source's size and target in words."""

    blocks: DataFrame
    sizes: dict[str | None, int]
    targets: dict[str | None, float]


def n_words(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def share_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float,
                  max_repeats: float = MAX_REPEATS) -> dict[str | None, float]:
    """Split ``total`` words among sources by weight, none above ``max_repeats`` times its size.

    What a source cannot take is shared again among the others by weight.
    """
    targets = {s: 0.0 for s in sizes}
    open_sources = [s for s in sizes if weights[s] > 0]
    left = float(total)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if weights[s] * unit > max_repeats * sizes[s]]
        if not full:
            targets |= {s: weights[s] * unit for s in open_sources}
            break
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
            left -= targets[s]
            open_sources.remove(s)
    return targets


def pick_blocks(words: Sequence[int], target: float, rng: np.random.Generator) -> np.ndarray:
    """How often each block is taken so that their words come as near to ``target`` as they can.

    Every block is taken as often as fits into the target; of the permuted
    blocks, those that still fit are taken once more.  A last one that overshoots
    is added if that comes nearer.
    """
    words = np.asarray(words, np.int64)
    whole = int(target // words.sum()) if words.sum() else 0
    taken = np.full(len(words), whole)
    left = target - whole * words.sum()
    rest = []
    for k in rng.permutation(len(words)):
        if 0 < words[k] <= left:
            taken[k] += 1
            left -= words[k]
        elif words[k]:
            rest.append(k)
    if rest:
        smallest = min(rest, key=lambda k: words[k])
        if words[smallest] - left < left:
            taken[smallest] += 1
    return taken


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard, ``(shards, sources)``; the columns add up to ``quotas``.

    Shards get equally many blocks, give or take one.
    """
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    blocks = int(quotas.sum())
    share = blocks * half // shards
    left = rng.multivariate_hypergeometric(quotas, share) if blocks else quotas
    return np.concatenate((split_quotas(left, half, rng), split_quotas(quotas - left, shards - half, rng)))


def block_of(doc_id: Column, text: Column, blocks: int = BLOCKS, seed: int = SEED) -> Column:
    """Block of a document within its source."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(blocks)).cast("int")


def place_in_shard(doc_id: Column, copy: Column, shard: Column, seed: int = SEED) -> Column:
    """Random value by which a shard orders its documents."""
    return F.xxhash64(F.lit(seed), doc_id, copy, shard)


def plan_mix(sized: DataFrame, weights: Mapping[str | None, float] | Sequence[float], ratio: float,
             shards: int = SHARDS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> Mix:
    """Choose the blocks of a mix from documents ``(source, block, size)``.

    ``weights`` maps each source to its weight; a sequence is dealt repeatedly
    to the sources in code point order, NULL last.  The mix holds ``ratio`` times
    the words of all documents.  The same documents and seed give the same mix.
    """
    totals = sized.groupBy("source", "block").agg(F.sum("size").alias("size")).collect()
    sources = sorted({r.source for r in totals}, key=lambda s: (s is None, s or ""))
    if not isinstance(weights, Mapping):
        weights = {s: weights[k % len(weights)] for k, s in enumerate(sources)}
    words = {s: {} for s in sources}
    for r in totals:
        words[r.source][r.block] = r.size
    sizes = {s: sum(words[s].values()) for s in sources}
    targets = share_targets(sizes, weights, ratio * sum(sizes.values()), max_repeats)
    rng = np.random.default_rng(seed)
    copies: list[list[tuple[int, int]]] = []
    for s in sources:
        names = sorted(words[s])
        taken = pick_blocks([words[s][b] for b in names], targets[s], rng)
        taken = np.minimum(taken, max_repeats)
        dealt = [(b, c) for b, n in zip(names, taken) for c in range(int(n))]
        copies.append([dealt[k] for k in rng.permutation(len(dealt))])
    quotas = split_quotas(np.array([len(c) for c in copies], np.int64), shards, rng)
    rows, at = [], np.zeros(len(sources), np.int64)
    for shard, quota in enumerate(quotas):
        for k, n in enumerate(quota):
            rows += [(sources[k], b, shard, c) for b, c in copies[k][at[k]:at[k] + n]]
        at += quota
    spark = sized.sparkSession
    return Mix(spark.createDataFrame(rows, "source string, block int, shard int, copy int"), sizes, targets)


def mix_documents(docs: DataFrame, weights: Mapping[str | None, float] | Sequence[float],
                  ratio: float = 1.0, shards: int = SHARDS, doc_id: str = "doc_id",
                  text: str = "text", source: str = "source", seed: int = SEED) -> DataFrame:
    """The mix itself: documents of each shard in random order, a document once per copy taken.

    Columns are those of ``docs``.  Documents are taken whole.  Those without a
    word add nothing to a target and come with the rest of their block.  An
    empty table gives an empty mix.  Each shard is a partition, or several equal
    ones where it has more than ``TASK_WORDS`` words.
    """
    keys = {"_source": F.col(f"`{source}`"), "_block": block_of(F.col(f"`{doc_id}`"), F.col(f"`{text}`"), seed=seed)}
    keyed = docs.withColumns(keys)
    sized = keyed.select(F.col("_source").alias("source"), F.col("_block").alias("block"),
                         n_words(F.col(f"`{text}`")).alias("size"))
    mix = plan_mix(sized, weights, ratio, shards, seed=seed)
    taken = mix.blocks.select(*[F.col(c).alias(f"_taken_{c}") for c in mix.blocks.columns])
    place = place_in_shard(F.col(f"`{doc_id}`"), F.col("_taken_copy"), F.col("_taken_shard"), seed)
    parts = max(1, ceil(sum(mix.targets.values()) / shards / TASK_WORDS))  # of each shard
    return (
        keyed.join(F.broadcast(taken), F.col("_source").eqNullSafe(F.col("_taken_source"))
                   & (F.col("_block") == F.col("_taken_block")))
        .withColumn("_place", place)
        .withColumn("_part", (F.col("_taken_shard") * parts + F.pmod("_place", F.lit(parts))).cast("int"))
        .repartitionById(shards * parts, "_part")
        .sortWithinPartitions("_part", "_place")
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )


def count_taken(docs: DataFrame, weights: Mapping[str | None, float] | Sequence[float], ratio: float = 1.0,
                shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                seed: int = SEED) -> DataFrame:
    """What a mix takes of every document, and where it goes.

    Returns ``(doc_id, size, source, source_size, target, taken, shards, places)``.
    Sizes, targets and what is taken count words; repeats count each time, and
    documents left out have 0.  ``shards`` has the output shard of each copy that is
    taken, and ``places`` the values by which those shards order their documents.
    Repeated rows each give a row.
    """
    sized = materialize(docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{source}`").alias("source"),
        n_words(F.col(f"`{text}`")).alias("size"),
        block_of(F.col(f"`{doc_id}`"), F.col(f"`{text}`"), seed=seed).alias("block")))
    mix = plan_mix(sized, weights, ratio, shards, seed=seed)
    spark = docs.sparkSession
    sources = spark.createDataFrame(
        [(s, mix.sizes[s], mix.targets[s]) for s in mix.sizes],
        "name string, source_size long, target double")
    copies = mix.blocks.groupBy(F.col("source").alias("name"), F.col("block").alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("copy", "shard"))).alias("copies"))
    none = F.array().cast("array<struct<copy: int, shard: int>>")
    return (
        sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .join(F.broadcast(copies), F.col("source").eqNullSafe(F.col("name"))
              & (F.col("block") == F.col("part")), "left")
        .withColumn("copies", F.coalesce("copies", none))
        .select("doc_id", "size", "source", "source_size", "target",
                (F.col("size") * F.size("copies")).alias("taken"), F.col("copies.shard").alias("shards"),
                F.transform("copies", lambda c: place_in_shard(F.col("doc_id"), c["copy"], c["shard"], seed))
                .alias("places"))
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of half as many words again as all documents have, sources weighing 3, 1, 2 in turn.

    Returns ``(doc_id, size, source_size, target, taken, shards, places)`` for every
    document, as :func:`count_taken` does.
    """
    return count_taken(read_table(spark, data_dir, "documents"), (3, 1, 2), 1.5).drop("source")
