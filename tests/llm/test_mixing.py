"""Source mixing: targets, exact quotas, and what the mix holds."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.llm.mixing import count_taken, mix_documents, pick_blocks, share_targets, split_quotas


def test_targets_share_the_excess():
    sizes = {"a": 100, "b": 1000, "c": 1000, None: 0}
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    targets = share_targets(sizes, weights, 2100)
    assert targets["a"] == 200 and targets[None] == 0
    assert targets["b"] == pytest.approx(1900 / 3) and targets["c"] == pytest.approx(3800 / 3)
    assert sum(share_targets(sizes, weights, 9999).values()) == 4200
    assert share_targets({}, {}, 10) == {}


def test_quotas_are_split_exactly():
    rng = np.random.default_rng(1)
    quotas = np.array([700, 0, 31, 5])
    split = split_quotas(quotas, 13, rng)
    assert split.shape == (13, 4) and (split.sum(axis=0) == quotas).all() and (split >= 0).all()
    assert np.ptp(split.sum(axis=1)) <= 1


def test_blocks_come_near_the_target():
    rng = np.random.default_rng(2)
    words = rng.integers(1, 500, 300)
    for target in (0, 17, 30_000, words.sum(), 1.4 * words.sum(), 2 * words.sum()):
        taken = pick_blocks(words, target, rng)
        assert abs((taken * words).sum() - target) <= words.min() and taken.max() <= 2


def rows():
    rng = random.Random(4)
    found = [(i, "w " * rng.randint(0, 80), rng.choice(["a", "b", "c"])) for i in range(900)]
    found += [(1000 + i, "hot copy " * 20, "hot") for i in range(450)]
    return found + [(5, None, None), (6, "no source " * 9, None), (6, "no source " * 9, None),
                    (None, "no id", "a"), (7, "long " * 30_000, "b"), (8, "", "")]


def test_taken_words_follow_the_weights(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string").withColumn(
        "size", F.lit("clash"))
    got = count_taken(docs, (3, 1, 2), 1.5).collect()
    assert len(got) == len(rows())
    again = count_taken(docs.repartition(5), (3, 1, 2), 1.5).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    taken, target, longest = Counter(), {}, Counter()
    for r in got:
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[r.source] += r.taken
        target[r.source] = r.target
        longest[r.source] = max(longest[r.source], r["size"])
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in got))
    for s in target:
        assert abs(taken[s] - target[s]) <= longest[s] / (2 if s == "b" else 1)


def test_mix_holds_what_was_counted(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string")
    mix = mix_documents(docs, {"a": 1, "b": 0, "c": 1, "hot": 1, "": 0, None: 5}, 0.5, shards=4)
    assert mix.columns == docs.columns
    counted = count_taken(docs, {"a": 1, "b": 0, "c": 1, "hot": 1, "": 0, None: 5}, 0.5).collect()
    words = Counter()
    for r in mix.collect():
        words[r.source] += len((r.text or "").split())
    expected = Counter()
    for r in counted:
        expected[r.source] += r.taken
    assert +words == +expected and not words["b"]
    assert mix_documents(docs.limit(0), (1,)).count() == 0
    assert count_taken(docs.limit(0), (1,)).count() == 0


def test_documents_go_where_the_splitting_tree_sends_them(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string")
    counted = count_taken(docs, (3, 1, 2), 1.5, shards=4).collect()
    expected = {k: [] for k in range(4)}
    for r in counted:
        assert len(r.shards) == len(r.places) and r.taken == r["size"] * len(r.shards)
        for shard, place in zip(r.shards, r.places):
            expected[shard].append((place, str(r.doc_id)))
    mixed = mix_documents(docs, (3, 1, 2), 1.5, shards=4)
    found = {k: [] for k in range(4)}
    for r in mixed.withColumn("shard", F.spark_partition_id()).collect():
        found[r.shard].append(str(r.doc_id))
    assert found == {k: [d for _, d in sorted(v)] for k, v in expected.items()}
    assert min(map(len, found.values())) > len(counted) / 5
