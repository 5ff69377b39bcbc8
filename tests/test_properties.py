"""Building blocks checked against brute-force Python on generated tables."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabflow.operators.features import category_ranks, fit_one_hot
from tabflow.operators.profiling import corr, missing_profile
from tabflow.operators.relational import number_within
from tabflow.sources import shard_sizes

# Short codes including case and blank variants, which must stay distinct.
CODES = st.sampled_from(["a", "b", "B", "b ", "é", "z", "?", "", None])
# Quarter steps keep sums exact enough to compare without underflow noise.
NUMBERS = st.one_of(st.none(), st.just(float("nan")),
                    st.integers(-4000, 4000).map(lambda i: i / 4))


def ranked(values):
    counts = Counter(v for v in values if v is not None)
    return sorted(counts, key=lambda v: (-counts[v], v)), counts


@settings(max_examples=20, deadline=None)
@given(st.lists(CODES, min_size=1, max_size=40))
def test_category_ranks_match_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    order, counts = ranked(values)
    got = {r.value: (r.n, r.idx) for r in category_ranks(df, ["c"]).collect()}
    assert got == {v: (counts[v], i) for i, v in enumerate(order)}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["g", "h", "k"]), st.integers(-50, 50)),
                min_size=1, max_size=60, unique=True),
       st.integers(1, 7))
def test_number_within_matches_brute_force(spark, rows, slices):
    df = spark.createDataFrame(rows, "g string, x int")
    got = {(r.g, r.x): r.idx for r in
           number_within(df, "g", [F.col("x").desc()], slices=slices).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        for i, x in enumerate(sorted((x for h, x in rows if h == g), reverse=True)):
            want[(g, x)] = i
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.integers(0, 3000), st.integers(1, 9), st.integers(1, 12))
def test_shard_sizes_are_near_equal_at_any_partitioning(spark, rows, parts, n):
    sizes = {r.shard: r.n for r in shard_sizes(spark.range(0, rows, 1, parts), n).collect()}
    assert sorted(sizes) == list(range(n))
    assert sum(sizes.values()) == rows
    assert max(sizes.values()) - min(sizes.values()) <= parts


def test_number_within_spreads_one_group_over_slices(spark):
    df = spark.range(5000).select(F.lit("g").alias("g"), F.col("id").alias("x"))
    numbered = number_within(df, "g", [F.col("x")], slices=8)
    per_task = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 1
    assert max(r["count"] for r in per_task) < 5000
    assert numbered.filter(F.col("idx") != F.col("x")).count() == 0


@settings(max_examples=20, deadline=None)
@given(st.lists(CODES, min_size=1, max_size=30), st.lists(CODES, min_size=1, max_size=10))
def test_one_hot_matches_brute_force(spark, train, probe):
    enc = fit_one_hot(spark.createDataFrame([(v,) for v in train], "c string"), ["c"])
    order, _ = ranked(train)
    slots = order[:-1]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(probe)], "i int, c string")
    got = {r.i: r.v for r in df.select("i", enc.array("c").alias("v")).collect()}
    for i, v in enumerate(probe):
        assert got[i] == [1.0 if v == s else 0.0 for s in slots]


def brute_corr(xs, ys):
    pairs = [(x, y) for x, y in zip(xs, ys)
             if x is not None and y is not None and not math.isnan(x) and not math.isnan(y)]
    if len(pairs) < 2:
        return None
    a = np.array(pairs)
    sx, sy = a[:, 0].std(), a[:, 1].std()
    if sx == 0 or sy == 0:
        return None
    return float(((a[:, 0] - a[:, 0].mean()) * (a[:, 1] - a[:, 1].mean())).mean() / (sx * sy))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(NUMBERS, NUMBERS), max_size=25))
def test_corr_matches_pairwise_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double")
    got = corr(df, "a", "b").first().r
    want = brute_corr([r[0] for r in rows], [r[1] for r in rows])
    if want is None or abs(want) > 1 - 1e-9:
        # Near a constant column, rounding decides between NULL and a number; never beyond 1.
        assert got is None or abs(got) <= 1
    else:
        assert got == pytest.approx(want, abs=1e-6)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(NUMBERS, CODES), max_size=30))
def test_missing_profile_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "x double, s string")
    got = {r.column_name: (r.n_rows, r.n_missing) for r in missing_profile(df, "t").collect()}
    miss_x = sum(1 for x, _ in rows if x is None or math.isnan(x))
    miss_s = sum(1 for _, s in rows if s is None)
    assert got == {"x": (len(rows), miss_x), "s": (len(rows), miss_s)}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), CODES), min_size=1, max_size=60),
       st.integers(1, 9), st.integers(0, 2**31 - 1))
def test_split_depends_only_on_key_and_seed(spark, rows, parts, seed):
    from tabflow.operators.features import assign_split

    df = spark.createDataFrame(rows, "k long, s string")
    a = assign_split(df, ["k", "s"], seed=seed).collect()
    b = assign_split(df.repartition(parts), ["k", "s"], seed=seed).collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)
    by_key = {}
    for r in a:
        by_key.setdefault((r.k, r.s), set()).add(r.split)
    assert all(len(v) == 1 for v in by_key.values())


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-1000, 1000), min_size=2, max_size=25, unique=True), st.integers(1, 9))
def test_corr_of_a_line_is_one(spark, xs, slope):
    df = spark.createDataFrame([(float(x), float(slope * x)) for x in xs], "a double, b double")
    assert corr(df, "a", "a").first().r == 1.0
    assert corr(df, "a", "b").first().r == pytest.approx(1.0, abs=1e-9)
