"""Shards: smallest possible largest shard, whole groups, gapless slots."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from tabflow.llm.sharding import assign_shards, minimax_cuts


def greedy_runs(sizes, capacity):
    runs, room = 1, capacity
    for s in sizes:
        if s > room:
            runs, room = runs + 1, capacity
        room -= s
    return runs


def smallest_capacity(sizes, shards):
    low, high = max(sizes), sum(sizes)
    while low < high:
        mid = (low + high) // 2
        low, high = (low, mid) if greedy_runs(sizes, mid) <= shards else (mid + 1, high)
    return low


@pytest.mark.parametrize("seed,spread", [(1, "even"), (2, "crowded"), (3, "few")])
def test_capacity_matches_brute_force(spark, seed, spread):
    rng = random.Random(seed)
    n, width = {"even": (3000, 1 << 63), "crowded": (2000, 5000), "few": (9, 1 << 63)}[spread]
    groups = sorted({rng.randrange(-width, width): rng.randint(16, 3000) for _ in range(n)}.items())
    cuts = minimax_cuts(spark.createDataFrame(groups, "hash long, size long"), 7)
    alone = set(cuts.alone)
    rest = [s for h, s in groups if h not in alone]
    assert cuts.capacity == smallest_capacity(rest, 7 - len(alone))
    assert len(cuts.firsts) + len(alone) < 7 + 1


def test_shards_keep_copies_together_and_number_slots(spark):
    rng = random.Random(5)
    rows = [(i, "w" * rng.randint(0, 900) + str(i)) for i in range(600)]
    rows += [(1000 + i, "copy " * 40) for i in range(300)]  # a third of all rows
    rows += [(2000, None), (2001, None), (2002, ""), (5, rows[5][1]), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("clash"))
    placed, cuts = assign_shards(docs, 10)
    got = placed.collect()
    assert len(got) == len(rows)
    by_shard, shard_of_crc = {}, {}
    for r in got:
        by_shard.setdefault(r.shard, []).append(r)
        assert shard_of_crc.setdefault((r.text_crc32, r.size), r.shard) == r.shard
    for members in by_shard.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    assert set(by_shard) <= set(range(10))
    hot = shard_of_crc[next((r.text_crc32, r.size) for r in got if r.doc_id == 1000)]
    others = [sum(r.size for r in m) for s, m in by_shard.items() if s != hot]
    assert max(others) == cuts.capacity and max(others) < 1.1 * sum(others) / 9


def test_empty_table_and_single_shard(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert assign_shards(none, 4)[0].count() == 0
    one = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert {(r.shard, r.slot) for r in assign_shards(one, 1)[0].collect()} == {(0, 0), (0, 1)}
    with pytest.raises(ValueError):
        assign_shards(one, 0)
