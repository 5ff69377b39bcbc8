"""Lexical search: the ranks of a plain scan, and bounds that rule documents out."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.llm import lexical_search
from tabflow.llm.lexical_search import Query, Segment, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def scan(docs, queries, best):
    """Score every document for every query."""
    counted = [(key, Counter(plain_terms(text))) for key, text in docs]
    n_docs = sum(bool(c) for _, c in counted)
    n_terms = sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    items = {}
    for key, text in queries:
        items.setdefault(key, set()).update(plain_terms(text))
    found = set()
    for item, used in items.items():
        scored = []
        for key, c in counted:
            m = 10 + 90 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in used if c[t])
            if score > 0:
                scored.append((-score, key is None, key or 0, key))
        found |= {(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:best], 1)}
    return found


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    words = ["the", "of", "İstanbul", "ÄRGER", "Ärger", "x1", "émile", *(f"w{i}" for i in range(60))]
    weights = [40, 30, 5, 3, 3, 5, 5, *(60 / (i + 1) for i in range(60))]
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(words, weights, k=rng.randint(0, 60)))) for i in range(900)]
    docs += [(2000 + i, "The W3 of w7") for i in range(400)]
    docs += [(3000, None), (3001, ""), (3002, "?!"), (None, "w1 w2"), docs[5], docs[5], (3003, "w9 the " * 30_000)]
    queries = [(i, " ".join(rng.choices(words, weights, k=rng.randint(1, 12)))) for i in range(40)]
    queries += [(50, None), (51, "..."), (52, "unseen"), (None, "w4 of"), (53, "w5"), (53, "w6"), queries[0]]
    return docs, queries


@pytest.mark.parametrize("best, items", [(10, 2000), (3, 12)])
def test_ranks_are_those_of_a_scan(spark, monkeypatch, corpus, best, items):
    monkeypatch.setattr(lexical_search, "ITEMS", items)
    docs, queries = corpus
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").withColumn("n", F.lit(1)),
                             spark.createDataFrame(queries, "item_id long, text string"), best).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len({(r.item_id, r["rank"]) for r in got})
    assert {tuple(r) for r in got} == scan(docs, queries, best)


def test_pair_bounds_are_tighter_and_hold():
    rng = np.random.default_rng(1)
    table = rng.integers(1, 1000, (6, 500)) * (rng.random((6, 500)) < 0.2)
    table[0, table[1] > 0] = 0  # never together
    term, documents = np.nonzero(table)
    segment = Segment(documents, term, table[term, documents].astype(np.int64), 500, 6)
    query = Query(0, list(range(6)))
    for pair in query.pairs:
        segment.add_pair(pair)
    bounds = segment.bounds(query)
    assert all(table[:k].sum(0).max(initial=0) <= bounds[k] <= segment.most[:k].sum() for k in range(7))
    assert bounds[2] == segment.most[:2].max()
    scores = table.sum(0)
    for least in (1, 500, 1500, 2500):
        found, own = segment.search(query, least)
        assert sorted(found) == list(np.flatnonzero(scores >= least)) and (own == scores[found]).all()


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), queries).count() == 0
    assert rank_documents(docs, queries.limit(0)).count() == 0
    assert rank_documents(docs, queries).count() == 1
