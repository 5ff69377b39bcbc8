"""SimHash fingerprints, their links and the groups, against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tabflow.llm import simhash
from tabflow.llm.simhash import fingerprint, keep_one_per_group, near_duplicate_groups, print_roots


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(prints, max_bits=4):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    values = sorted(prints)
    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= max_bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    groups = {}
    for p in values:
        groups.setdefault(find(p), set()).add(p)
    return {frozenset(g) for g in groups.values() if len(g) > 1}


def scattered(rng, centres, each, flips):
    """Fingerprints around random centres, each with up to ``flips`` bits changed."""
    found = set()
    for _ in range(centres):
        centre = rng.getrandbits(64)
        for _ in range(each):
            p = centre
            for bit in rng.sample(range(64), rng.randint(0, flips)):
                p ^= 1 << bit
            found.add(p - (1 << 64) if p >> 63 else p)
    return sorted(found)


def found_groups(spark, prints):
    rows = print_roots(spark.createDataFrame([(p,) for p in prints], "print long")).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["root"], {r["root"]}).add(r["print"])
    return {frozenset(g) for g in groups.values()}


def test_fingerprint_matches_definition():
    rng = random.Random(1)
    texts = [None, "", " \t\n\x0b\x0c\r ", "one", "One two  THREE", "É a b c d É", "a\x85b c d e f g"]
    texts += [" ".join(rng.choices(["Aa", "b", "çç", "dd,", "e"], k=rng.randint(1, 60))) for _ in range(40)]
    for text in texts:
        assert fingerprint(text) & (2 ** 64 - 1) == plain_fingerprint(text)


def test_long_text_is_counted_in_chunks(monkeypatch):
    text = " ".join(str(i * i) for i in range(900))
    whole = fingerprint(text)
    monkeypatch.setattr(simhash, "_CHUNK", 64)
    assert fingerprint(text) == whole


def test_links_match_brute_force(spark):
    rng = random.Random(2)
    prints = scattered(rng, 60, 8, 4) + scattered(rng, 300, 1, 0)
    assert found_groups(spark, prints) == plain_roots(prints)


def test_index_leaves_out_groups_and_loses_no_link(monkeypatch):
    asked, may_link = [], simhash._may_link

    def counted(level, a, b, max_bits):
        near = may_link(level, a, b, max_bits)
        asked.append((len(near), int((~near).sum())))
        return near

    monkeypatch.setattr(simhash, "_may_link", counted)
    rng = random.Random(6)
    for prints in ([5], [5, 6, 1 << 62], scattered(rng, 9, 5, 5), scattered(rng, 150, 4, 4), scattered(rng, 1, 500, 12), scattered(rng, 3000, 1, 0)):
        asked.clear()
        a, b = simhash._node_links(np.zeros(len(prints), np.int64), np.array(prints, np.int64).view(np.uint64), 4)
        groups = {p: {p} for p in prints}
        for x, y in zip(a.view(np.int64).tolist(), b.view(np.int64).tolist()):
            groups[x] |= groups[y]
            for p in groups[x]:
                groups[p] = groups[x]
        assert {frozenset(g) for g in groups.values() if len(g) > 1} == plain_roots(prints)
    compared, left_out = map(sum, zip(*asked))  # of the last, 3000 unrelated fingerprints
    assert left_out > compared / 2 and compared < len(prints) ** 2 / 6


def test_hot_nodes_are_tiled_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 40)
    rng = random.Random(3)
    prints = scattered(rng, 2, 300, 9)
    assert found_groups(spark, prints) == plain_roots(prints)


def test_groups_and_the_one_that_stays(spark):
    base = [f"w{i}" for i in range(20000)]
    near = base[:-1] + ["other"]
    rows = [
        (7, " ".join(base)), (3, " ".join(near)), (9, " ".join(base).upper()), (9, " ".join(base).upper()),
        (1, " ".join(f"x{i}" for i in range(300))), (20, None), (21, ""), (None, " \n"),
        (None, "only without id " * 5), (None, "only without id " * 5),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"print": F.lit("clash"), "row": F.lit(1)})
    groups = {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert {(7, 3), (3, 3), (9, 3), (1, 1), (20, 20), (21, 20), (None, 20), (None, None)} == groups
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "20", "3", "None"]


def test_group_is_named_by_its_smallest_id_whichever_print_holds_it(spark):
    rng = random.Random(4)
    texts = []
    for g in range(12):
        base = [f"g{g}w{i}" for i in range(1500)]
        texts.append(" ".join(base))
        while True:
            near = base.copy()
            near[rng.randrange(1500)] = f"other{rng.random()}"
            changed = fingerprint(" ".join(near)) ^ fingerprint(texts[-1])
            if 1 <= (changed & (2 ** 64 - 1)).bit_count() <= 4:
                break
        texts.append(" ".join(near))
    # Each pair is there twice: with the smallest id on the smaller fingerprint, and on the larger.
    for order in (1, -1):
        docs = spark.createDataFrame([(100 + order * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
        groups = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
        for i in range(0, len(texts), 2):
            pair = {100 + order * i, 100 + order * (i + 1)}
            assert {groups[d] for d in pair} == {min(pair)}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(none).count() == 0
    assert keep_one_per_group(none).count() == 0
