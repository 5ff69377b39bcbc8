"""Tokenization, cutting and packing: exact ids, whole documents, few sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabflow.llm.packing import (
    _CHUNK,
    default_tokenizer,
    load_tokenizer,
    pack,
    pack_documents,
    plan_sequences,
    token_ids,
)


def texts():
    rng = random.Random(1)
    alphabet = ["a", "the", "Ärger", " ", "  ", "\n", "\t", "'s", "'ll", "42", "!?", "𝒳", "é", " ", "<|endoftext|>", "_"]
    return ["", "one", " lead and trail ", "x" * 5000] + [
        "".join(rng.choices(alphabet, k=rng.randint(1, 200))) for _ in range(200)]


def test_ids_are_those_of_the_tokenizer():
    reference = Tokenizer.from_file(default_tokenizer())
    fast = load_tokenizer(default_tokenizer())
    assert 50256 in token_ids(fast, "end<|endoftext|>start")
    for text in [*texts(), "plain words of a long text " * (_CHUNK // 10), " " * 3000 + "end"]:
        assert token_ids(fast, text).tolist() == reference.encode(text, add_special_tokens=False).ids + [2]
    assert token_ids(fast, None).tolist() == [2]


def test_very_long_white_space():
    reference = Tokenizer.from_file(default_tokenizer())
    fast = load_tokenizer(default_tokenizer())
    for space in (" ", "\t", " \n", "\u3000"):
        run = space * (_CHUNK // len(space) + 5)
        for text in (run, f"a{run}", f"{run}b c", f"a{run}\n.", f"x {run}<|endoftext|>{run}y"):
            assert token_ids(fast, text).tolist() == reference.encode(text, add_special_tokens=False).ids + [2]
    assert len(token_ids(fast, " " * 5_000_000)) == 5_000_001


def best_fit(lengths, capacity):
    rooms = []
    for s in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= s]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - s)
        else:
            rooms.append(capacity - s)
    return len(rooms)


@pytest.mark.parametrize("seed", range(8))
def test_plan_needs_no_more_sequences_than_best_fit(seed):
    rng = random.Random(seed)
    lengths = [min(100, int(rng.paretovariate(0.6)) if seed % 2 else rng.randint(1, 100)) for _ in range(rng.randint(1, 400))]
    plan = plan_sequences(Counter(lengths), 100)
    packed = Counter()
    for content, times in plan:
        assert sum(content) <= 100 and times > 0
        for s in content:
            packed[s] += times
    assert packed == Counter(lengths)
    assert sum(times for _, times in plan) <= best_fit(lengths, 100)


def test_dominance_is_optimal_where_it_applies():
    assert sorted(plan_sequences({60: 1, 40: 1, 55: 1, 45: 1, 100: 2}, 100)) == [((55, 45), 1), ((60, 40), 1), ((100,), 2)]
    # Nothing dominates for 70, but 60 and 40 fill a sequence.
    assert plan_sequences({70: 1, 60: 1, 40: 1, 20: 1, 5: 2}, 100)[0] == ((60, 40), 1)
    assert plan_sequences({}, 100) == []


def test_pieces_cover_every_document(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["alpha", "beta", "gamma"], k=rng.randint(0, 3000)))) for i in range(60)]
    rows += [(100 + i, "a hot copy") for i in range(50)] + [(7, rows[7][1]), (200, None), (201, ""), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("offset", F.lit("clash"))
    got = pack_documents(docs, default_tokenizer()).collect()
    fast = load_tokenizer(default_tokenizer())
    expected = Counter()
    for key, text in rows:
        ids = token_ids(fast, text)
        edges = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        for k, (a, b) in enumerate(zip(edges, edges[1:])):
            expected[key, k, a, b - a, zlib.crc32(ids[a:b].astype("<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == expected
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        ends = np.cumsum([n for _, n in parts])
        assert [o for o, _ in parts] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(sequences) <= best_fit([r.length for r in got], 1024)
    assert pack_documents(docs.limit(0), default_tokenizer()).count() == 0


def test_lengths_are_checked(spark):
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 0, 2000)], "doc_id long, piece int, length long"))
    assert os.path.exists(default_tokenizer())


def test_pieces_are_packed_with_default_partitions(spark, default_partitions):
    pieces = spark.createDataFrame([(k, 0, 512) for k in range(10)], "doc_id long, piece int, length long")
    places = sorted((r.sequence_id, r.offset) for r in pack(pieces).collect())
    assert places == [(k, offset) for k in range(5) for offset in (0, 512)]
