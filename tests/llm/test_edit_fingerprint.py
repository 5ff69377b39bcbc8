"""The edit embedding against a plain walk, and how fingerprints react to edits."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.llm.edit_fingerprint import (
    _STAY,
    PERIOD,
    _mixed,
    banding,
    bands,
    find_similar,
    fingerprint,
    fingerprints,
    likeness,
    walk,
)


def prose(rng, n):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(n))


def test_walk_matches_one_character_at_a_time():
    rng = random.Random(1)
    for n in (1, 2, 3, 4, 5, 1000):
        codes = np.array([rng.choice([97, 101, 228, 0x1D4B3, 32]) for _ in range(n)], np.uint32)
        step, expected = 0, [0]
        for c in _mixed(codes, 2654435761) >> np.uint32(29):
            step += int(_STAY[c, step % PERIOD])
            expected.append(step)
        assert walk(codes).tolist() == expected


def test_likeness_follows_edits():
    rng = random.Random(2)
    edited, unrelated = [], []
    for _ in range(60):
        text = prose(rng, rng.randint(30, 3000))
        other = prose(rng, rng.randint(30, 3000))
        words = text.split(" ")
        del words[len(words) // 3]
        edited.append(likeness(fingerprint(text), fingerprint(" ".join(words))))
        unrelated.append(likeness(fingerprint(text), fingerprint(other)))
    assert np.median(edited) > 0.6 and max(unrelated) < 0.4 and np.mean(edited) > 3 * np.mean(unrelated)


def test_replaced_end_costs_its_share():
    rng = random.Random(3)
    for n in (40, 300, 5000):
        text = prose(rng, n)
        cut = len(text) * 3 // 4
        found = likeness(fingerprint(text), fingerprint(text[:cut] + prose(rng, n)[:len(text) - cut]))
        assert 0.65 < found < 0.9


def test_odd_texts(spark):
    assert fingerprint(None) == fingerprint("") == "00" and likeness("00", "00") == 1.0
    assert likeness("00", fingerprint("a")) == 0.0
    long = "very long text é𝒳 " * 100_000
    assert len(fingerprint(long)) <= 258 and likeness(fingerprint(long), fingerprint(long[:-1])) > 0.95
    docs = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "doc_id long, text string").withColumn(
        "likeness", F.lit("clash"))
    assert [r[0] for r in docs.select(fingerprints(F.col("text"))).collect()] == ["00", fingerprint("x"), fingerprint("x")]


def test_similar_documents_are_found(spark):
    rng = random.Random(4)
    texts = [prose(rng, 400) for _ in range(120)]
    changed = [t[:len(t) * 4 // 5] + prose(rng, 80) for t in texts[:40]]
    docs = spark.createDataFrame(
        list(enumerate(texts)) + [(1000 + i, t) for i, t in enumerate(changed)] + [(None, texts[0])],
        "doc_id long, text string")
    found = {(r.query_id, r.doc_id) for r in find_similar(docs.where("doc_id < 40"), docs).collect()}
    assert {(i, i) for i in range(40)} <= found and (0, None) in found
    assert sum((i, 1000 + i) in found for i in range(40)) >= 36
    assert all(d is None or q == d % 1000 for q, d in found)
    assert find_similar(docs.limit(0), docs).count() == 0


def test_scattered_differences_share_a_band():
    rng = random.Random(5)
    for least in (0.6, 0.3):
        cut, met = banding(least), 0
        for _ in range(400):
            digits = rng.choices("0123456789abcdef", k=rng.randint(128, 256))
            other = digits.copy()
            for at in rng.sample(range(len(digits)), int(len(digits) * (1 - least) + 1e-9)):
                other[at] = "123456789abcdef0"[int(digits[at], 16)]
            a, b = "03" + "".join(digits), "03" + "".join(other)
            assert least <= likeness(a, b) < least + 0.01
            met += not set(bands(a, cut)).isdisjoint(bands(b, cut))
        assert met > 0.95 * 400
    assert banding(0.9).count < banding(0.6).count and banding(0.3).width < banding(0.6).width
    for least in (0, 1.1):
        with pytest.raises(ValueError):
            banding(least)


def test_search_matches_brute_force_at_low_likeness(spark):
    rng = random.Random(6)
    texts = [prose(rng, rng.randint(5, 200)) for _ in range(60)]
    texts += [t[:len(t) // 2] + prose(rng, 60) for t in texts[:30]] + [None, "", "a"]
    prints = [fingerprint(t) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.query_id, r.doc_id): r.likeness for r in find_similar(docs, docs, 0.3).collect()}
    expected = {(i, j): likeness(a, b) for i, a in enumerate(prints) for j, b in enumerate(prints)}
    expected = {pair: x for pair, x in expected.items() if x >= 0.3}
    assert found.items() <= expected.items() and len(found) >= 0.95 * len(expected)
