"""Exact duplicates: the same groups as a dictionary gives, however the index is split."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tabflow.llm import exact_copies
from tabflow.llm.exact_copies import find_copies, split_buckets


def brute_force(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[text or ""].append(key)
    found = Counter()
    for text, ids in groups.items():
        ids.sort(key=lambda k: (k is not None, k), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for place, key in enumerate(ids):
            found[key, ids[0], len(ids), place == 0, digest] += 1
    return found


def odd_rows():
    rng = random.Random(5)
    texts = ["", "a", "A", "a ", "é", "é", "long " * 40_000] + [f"text {i} " * rng.randint(1, 40) for i in range(150)]
    rows = [(i, rng.choice(texts)) for i in range(400)]
    rows += [(1000 + i, "a hot copy") for i in range(300)]  # over a third of all rows
    return rows + [(2000, None), (2001, None), (None, "a"), (None, None), rows[3], rows[3], (5000, "last"), (5000, "last")]


@pytest.mark.parametrize("page", [exact_copies.PAGE, 3000])
def test_groups_are_those_of_equal_texts(spark, page):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("clash")).repartition(5)
    assert Counter(tuple(r) for r in find_copies(docs, page=page).collect()) == brute_force(rows)


@pytest.mark.parametrize("page", [exact_copies.PAGE, 3000])
def test_texts_that_share_a_hash_stay_apart(spark, monkeypatch, page):
    monkeypatch.setattr(exact_copies, "text_key", lambda text: F.length(text) % 3)
    rows = odd_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(tuple(r) for r in find_copies(docs, page=page).collect()) == brute_force(rows)


def test_overfull_buckets_are_split(spark):
    rng = random.Random(2)
    sizes = {rng.getrandbits(64) - 2**63: rng.randint(1, 400) for _ in range(500)}
    sizes[7] = 5500
    placed = split_buckets(spark.createDataFrame(list(sizes.items()), "key long, bytes long"), 1000).collect()
    assert sorted(r.key for r in placed) == sorted(sizes)
    buckets = defaultdict(list)
    for r in placed:
        assert r.prefix == (r.key if r.depth == 64 else (r.key % 2**64) >> (64 - r.depth))
        buckets[r.depth, r.prefix].append(r)
    for members in buckets.values():
        assert sum(sizes[r.key] for r in members) <= 1000 * members[0].pages
    assert {r.pages for r in buckets[64, 7]} == {6}
    assert len({depth for depth, _ in buckets}) > 2


def test_no_documents(spark):
    assert find_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
