"""Edge cases of the operators on small tables built by the tests."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tabflow.operators import evaluation
from tabflow.operators.cleaning import drop_incomplete, normalize_names, preview
from tabflow.operators.features import (
    assign_split,
    category_ranks,
    fit_one_hot,
    fit_standardizer,
)
from tabflow.operators.profiling import (
    class_shares,
    corr,
    corr_matrix,
    describe,
    missing_profile,
    row_counts,
    value_counts,
)
from tabflow.sources import read_csv, shard, shard_sizes, write_csv

CLASSES = {"p": "p", "e": "e"}


def test_csv_question_mark_needs_null_value(spark, scratch):
    path = os.path.join(scratch, "q.csv")
    with open(path, "w") as fh:
        fh.write("a,b\n1,x\n?,y\n3,\n")
    plain = read_csv(spark, path)
    assert dict(plain.dtypes)["a"] == "string"
    marked = read_csv(spark, path, null_value="?")
    assert dict(marked.dtypes)["a"] == "int"
    assert marked.filter(F.col("a").isNull()).count() == 1
    assert plain.filter(F.col("b").isNull()).count() == 1


def test_csv_round_trip_keeps_blanks_and_nulls(spark, scratch):
    df = spark.createDataFrame([("E ", " x"), (None, "y"), ("p", "a,b")], "c string, d string")
    path = write_csv(df, os.path.join(scratch, "rt"))
    back = read_csv(spark, path)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_normalize_names_renames_class_and_hyphens(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`class` int, `cap-shape` int, ok int")
    assert normalize_names(df).columns == ["answer", "cap_shape", "ok"]


def test_normalize_names_reports_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`a-b` int, a_b int")
    with pytest.raises(ValueError, match="a-b.*a_b"):
        normalize_names(df)


def test_drop_incomplete_drops_null_and_nan_only(spark):
    df = spark.createDataFrame(
        [(float("nan"), "a"), (None, "b"), (1.0, ""), (2.0, "?")], "x double, s string")
    kept = drop_incomplete(df).collect()
    assert sorted(r.s for r in kept) == ["", "?"]


def test_row_counts(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "c"), (2.0, None)],
                               "x double, s string")
    r = row_counts(df).first()
    assert (r.n_rows, r.n_complete) == (4, 1)


def test_class_shares_counts_unlisted_values_in_total(spark):
    df = spark.createDataFrame([("p",), ("e",), ("e",), ("x",), (None,)], "c string")
    r = class_shares(df, "c", CLASSES).first()
    assert (r.total, r.n_p, r.n_e, r.pct_p, r.pct_e) == (4, 1, 2, 25.0, 50.0)


def test_class_shares_only_nulls(spark):
    df = spark.createDataFrame([(None,), (None,)], "c string")
    r = class_shares(df, "c", CLASSES).first()
    assert (r.total, r.n_p, r.n_e, r.pct_p, r.pct_e) == (0, 0, 0, None, None)


def test_class_shares_no_rows(spark):
    df = spark.createDataFrame([], "c string")
    r = class_shares(df, "c", CLASSES).first()
    assert (r.total, r.n_p, r.n_e, r.pct_p, r.pct_e) == (0, None, None, None, None)


def test_class_shares_rounds_half_up(spark):
    df = spark.range(20000).select(F.when(F.col("id") < 201, "p").otherwise("e").alias("c"))
    assert class_shares(df, "c", CLASSES).first().pct_p == 1.01


def test_class_shares_case_and_blanks_count_only_in_total(spark):
    df = spark.createDataFrame([("P",), ("E ",), ("p",)], "c string")
    r = class_shares(df, "c", CLASSES).first()
    assert (r.total, r.n_p, r.n_e) == (3, 1, 0)


def test_value_counts_keeps_null_group(spark):
    df = spark.createDataFrame([("a",), (None,), ("a",), (None,)], "c string")
    assert sorted(value_counts(df, "c").collect(), key=str) == sorted(
        [(None, 2), ("a", 2)], key=str)


def test_corr_skips_missing_pairs(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (None, 9.0)], "a double, b double")
    assert corr(df, "a", "b").first().r == pytest.approx(1.0)
    assert corr(df, "a", "b", nulls="zero").first().r == pytest.approx(-0.610658, abs=1e-6)


def test_corr_constant_or_short_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    assert corr(df, "a", "b").first().r is None
    one = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    assert corr(one, "a", "b").first().r is None


def test_corr_matrix_is_symmetric_with_unit_diagonal(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0.0), (2.0, 1.0, 0.0), (3.0, 5.0, 0.0), (4.0, 3.0, 0.0)],
                               "a double, b double, c double")
    cells = {(r.a, r.b): r.r for r in corr_matrix(df, ["a", "b", "c"]).collect()}
    assert len(cells) == 9
    assert cells[("a", "b")] == cells[("b", "a")]
    assert cells[("a", "a")] == pytest.approx(1.0)
    assert cells[("c", "c")] is None and cells[("a", "c")] is None


def test_describe_types_and_string_order(spark):
    df = spark.createDataFrame([(1, "b"), (3, "B"), (None, "a ")], "n int, s string")
    rows = {r.column: r for r in describe(df).collect()}
    assert rows["n"]["count"] == 2 and rows["n"].mean == 2.0
    assert rows["n"].stddev == pytest.approx(math.sqrt(2.0))
    assert (rows["n"]["min"], rows["n"]["max"]) == ("1", "3")
    assert rows["s"].mean is None and (rows["s"]["min"], rows["s"]["max"]) == ("B", "b")


def test_missing_profile_counts_nan_in_floats_only(spark):
    df = spark.createDataFrame([(float("nan"), "", 0), (None, None, None), (1.0, "x", 999)],
                               "x double, s string, n int")
    rows = {r.column_name: r.n_missing for r in missing_profile(df, "t").collect()}
    assert rows == {"x": 2, "s": 1, "n": 1}


def test_preview_by_key(spark):
    df = spark.createDataFrame([(i, str(i)) for i in [5, 3, 9, 1, 7]], "id long, v string")
    assert [r.id for r in preview(df, 3, key="id").collect()] == [1, 3, 5]


def test_category_ranks_by_frequency_then_text(spark):
    df = spark.createDataFrame([("z",), ("b",), ("a",), ("z",), (None,)], "c string")
    got = {r.value: r.idx for r in category_ranks(df, ["c"]).collect()}
    assert got == {"z": 0, "a": 1, "b": 2}


def test_one_hot_drops_least_frequent_and_unseen(spark):
    df = spark.createDataFrame([("z",), ("b",), ("a",), ("z",)], "c string")
    enc = fit_one_hot(df, ["c"])
    probe = spark.createDataFrame([("z",), ("a",), ("b",), ("q",), (None,)], "c string")
    got = {r.c: r.v for r in probe.select("c", enc.array("c").alias("v")).collect()}
    assert got == {"z": [1.0, 0.0], "a": [0.0, 1.0], "b": [0.0, 0.0], "q": [0.0, 0.0],
                   None: [0.0, 0.0]}


def test_one_hot_single_category_has_no_slot(spark):
    df = spark.createDataFrame([("a",), ("a",)], "c string")
    enc = fit_one_hot(df, ["c"])
    assert enc.slot_names("c") == []
    assert df.select(enc.array("c").alias("v")).first().v == []


def test_standardize_sample_deviation_and_constant(spark):
    df = spark.createDataFrame([(11.0, 4.0), (12.0, 4.0), (13.0, 4.0), (None, 4.0)],
                               "x double, c double")
    exprs = [F.col("x"), F.col("c")]
    z = fit_standardizer(df, ["x", "c"], exprs).columns(exprs)
    got = sorted(tuple(r) for r in df.select(*z).collect() if r[0] is not None)
    assert got == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]


def test_split_ignores_partitioning_and_order(spark):
    df = spark.range(5000).withColumnRenamed("id", "key")
    a = assign_split(df.repartition(2), ["key"]).collect()
    b = assign_split(df.repartition(8).orderBy(F.rand(7)), ["key"]).collect()
    assert sorted(a) == sorted(b)
    test_share = sum(r.split == "test" for r in a) / 5000
    assert abs(test_share - 0.3) < 3 * math.sqrt(0.21 / 5000)


def test_split_keeps_copies_together(spark):
    df = spark.createDataFrame([("a", 1)] * 5 + [("b", 2)] * 5, "s string, n int")
    parts = assign_split(df, ["s", "n"]).groupBy("s").agg(F.countDistinct("split").alias("k"))
    assert all(r.k == 1 for r in parts.collect())


def test_shard_sizes_lists_every_shard(spark):
    df = spark.range(1003)
    sizes = {r.shard: r.n for r in shard_sizes(df, 8).collect()}
    assert sorted(sizes) == list(range(8))
    assert sum(sizes.values()) == 1003
    assert all(abs(n - 1003 / 8) <= 0.01 * 1003 + 100 for n in sizes.values())
    assert max(sizes.values()) - min(sizes.values()) <= df.rdd.getNumPartitions()


def test_shard_sizes_are_those_of_the_shards(spark):
    df = spark.range(0, 10_000, 1, 7)
    held = sorted(len(part) for part in shard(df, 8).rdd.glom().collect())
    assert max(held) - min(held) <= 7 and sum(held) == 10_000
    sizes = [r.n for r in shard_sizes(df, 8).collect()]
    assert max(sizes) - min(sizes) <= 7 and sum(sizes) == 10_000


def test_any_number_of_categories(spark):
    from tabflow.operators.features import category_ranks, category_totals, rank_slots, with_ranks

    df = spark.range(20_500).select((F.col("id") % 20_000).cast("string").alias("c"), "id")
    ranks = category_ranks(df, ["c"])
    assert category_totals(ranks, ["c"]) == {"c": 20_000}
    row = with_ranks(df, ranks, ["c"]).filter("id = 20499").select(
        "rank_c", rank_slots(F.col("rank_c"), 20_000).alias("slots")).first()
    assert 0 <= row.rank_c < 500  # one of the 500 values that come twice
    assert len(row.slots) == 19_999 and sum(row.slots) == row.slots[row.rank_c] == 1.0


def test_binary_outcomes(spark):
    rows = ([(1.0, 1.0)] * 3 + [(0.0, 0.0)] * 4 + [(0.0, 1.0)] * 2 + [(1.0, 0.0)])
    df = spark.createDataFrame(rows, "label double, prediction double")
    r = evaluation.binary_outcomes(df).first()
    assert (r.n, r.tp, r.tn, r.fp, r.fn) == (10, 3, 4, 2, 1)
    assert r.accuracy == pytest.approx(0.7)
    assert r.tp_share + r.tn_share + r.fp_share + r.fn_share == pytest.approx(1.0)


def test_accuracy_pct_rounds_half_up(spark):
    rows = [(1.0, 1.0)] * 5 + [(1.0, 0.0)] * 3
    df = spark.createDataFrame(rows, "label double, prediction double")
    r = evaluation.accuracy(df, with_pct=True).first()
    assert (r.accuracy, r.accuracy_pct) == (0.625, 63)


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.5)], "label double, prediction double")
    r = evaluation.regression_metrics(df).first()
    assert r.mse == pytest.approx(0.5 / 3)
    assert r.rmse == pytest.approx(math.sqrt(0.5 / 3))
    assert r.r2 == pytest.approx(1 - 0.5 / 2.0)


def test_sql_binds_tables_by_name(spark):
    from tabflow.operators.relational import sql

    df = spark.createDataFrame([("p",), ("e",), ("e",), (None,)], "class string")
    share = ("SELECT ROUND(100 * SUM(CASE WHEN Class = 'p' THEN 1 ELSE 0 END) / COUNT(class), 2)"
             " AS pct_p, COUNT(class) AS total FROM {Mushrooms}")
    assert tuple(sql(spark, share, Mushrooms=df).first()) == (33.33, 3)
    assert sql(spark, "SELECT COUNT(*) AS n FROM specimens", specimens=df).first().n == 4


def test_class_counts(spark):
    from tabflow.operators.profiling import class_counts

    df = spark.createDataFrame([("p",), ("e",), ("E ",), (None,)], "c string")
    r = class_counts(df, "c", CLASSES).first()
    assert (r.n_p, r.n_e, r.total) == (1, 1, 3)


def test_strict_encoding_fails_on_unseen_values(spark):
    train = spark.createDataFrame([("a",), ("b",), ("a",)], "c string")
    enc = fit_one_hot(train, ["c"], invalid="error")
    ok = spark.createDataFrame([("b",)], "c string")
    assert ok.select(enc.array("c").alias("v")).first().v == [0.0]
    bad = spark.createDataFrame([("z",)], "c string")
    with pytest.raises(Exception, match="value not seen"):
        bad.select(enc.array("c").alias("v")).collect()


def test_feature_pipeline_fits_on_one_table_and_replays_on_another(spark):
    from tabflow.operators.features import FeaturePipeline

    train = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (3.0, "b")], "x double, c string")
    test = spark.createDataFrame([(5.0, "b"), (2.0, "q")], "x double, c string")
    fitted = FeaturePipeline(numeric=["x"], categorical=["c"], standardize=True).fit(train)
    assert fitted.names == ["x", "c=a"]
    rows = fitted.transform(test, keep=["c"]).collect()
    got = {r.c: list(r.features.toArray()) for r in rows}
    sd_a = math.sqrt(1 / 3)
    assert got["b"] == pytest.approx([3.0, (0 - 2 / 3) / sd_a])
    assert got["q"] == pytest.approx([0.0, (0 - 2 / 3) / sd_a])


def test_split_parts_are_disjoint_and_complete(spark):
    from tabflow.operators.features import split

    df = spark.range(1000).withColumnRenamed("id", "key")
    a, b = split(df, ["key"], (0.7, 0.3), seed=3)
    ka = {r.key for r in a.collect()}
    kb = {r.key for r in b.collect()}
    assert not ka & kb and len(ka | kb) == 1000


def test_accuracy_counts_missing_labels_as_wrong(spark):
    df = spark.createDataFrame([(1.0, 1.0), (None, 0.0), (0.0, 0.0), (2.0, 0.0)],
                               "label double, prediction double")
    r = evaluation.accuracy(df).first()
    assert (r.n, r.accuracy) == (4, 0.5)


def test_one_pass_moments_match_the_aggregate_standardizer(spark):
    from tabflow.operators.features import fit_encoding_and_scaler

    rows = [(1.0, "a"), (2.0, "a"), (None, "b"), (4.0, None), (8.0, "c"), (3.0, "a")]
    df = spark.createDataFrame(rows, "x double, c string")
    enc, scaler, spec = fit_encoding_and_scaler(df, ["x"], ["c"])
    assert spec.names == ["x", "c=a", "c=b"]
    direct = fit_standardizer(df, spec.names, spec.exprs)
    assert scaler.means == pytest.approx(direct.means)
    assert scaler.stds == pytest.approx(direct.stds)


def test_profile_table(spark):
    from tabflow.operators.profiling import profile_table

    df = spark.createDataFrame([(1, 2.0, "a"), (2, 4.0, None), (3, 6.5, "c")],
                               "id long, y double, s string")
    reports = profile_table(df, target="y")
    assert tuple(reports["counts"].first()) == (3, 2)
    assert [r.column for r in reports["describe"].collect()] == ["id", "y", "s"]
    corr = {r.column: r.r for r in reports["correlations"].collect()}
    assert set(corr) == {"id", "y"} and corr["y"] == pytest.approx(1.0)


def test_text_in_numeric_features_fails_early(spark):
    from tabflow.operators.features import FeaturePipeline, FeatureSpec, prepare

    df = spark.createDataFrame([("1", 2.0), ("?", 3.0)], "a string, b double")
    with pytest.raises(TypeError, match="a \\(string\\)"):
        FeaturePipeline(numeric=["a", "b"]).fit(df)
    with pytest.raises(TypeError, match="a \\(string\\)"):
        prepare(df, FeatureSpec().add_numeric("a", "b"))


def test_one_hot_vectors_match_slot_expressions(spark):
    from tabflow.operators.features import FeaturePipeline, FeatureSpec

    # 120 categories with distinct frequencies, plus a numeric column.
    train = spark.range(7260).select(
        F.concat(F.lit("v"), F.floor(F.sqrt(F.col("id") * 2)).cast("string")).alias("c"),
        (F.col("id") % 7).cast("double").alias("x"))
    probe = train.limit(50).unionByName(
        spark.createDataFrame([("never", 1.0), (None, 2.0)], "c string, x double"))
    wide = FeaturePipeline(numeric=["x"], categorical=["c"]).fit(train)
    k = len(wide.encoding.vocab["c"])
    assert k > 100 and len(wide.names) == 1 + (k - 1)
    slots = FeatureSpec().add_numeric("x").add_one_hot(wide.encoding, "c").array()
    a = {(r.c, r.x): r.features for r in probe.select("c", "x", slots.alias("features")).collect()}
    b = {(r.c, r.x): r.features.toArray().tolist()
         for r in wide.transform(probe, keep=["c", "x"]).collect()}
    assert a == b
    assert b[("never", 1.0)] == [1.0] + [0.0] * (k - 1)
    assert b[(None, 2.0)] == [2.0] + [0.0] * (k - 1)


def test_plans_do_not_grow_with_the_categories(spark):
    from tabflow.operators.features import FeaturePipeline

    sizes = []
    for n in (5, 500):
        df = spark.range(5000).select(F.concat(F.lit("v"), (F.col("id") % n).cast("string")).alias("c"),
                                      F.rand(1).alias("x"), (F.col("id") % 3).cast("string").alias("d"))
        fitted = FeaturePipeline(["x"], ["c", "d"], standardize=True, components=2).fit(df)
        query = fitted.transform(df)._jdf.queryExecution()
        sizes.append(len(df._sc._jvm.PythonSQLUtils.explainString(query, "simple")))
    assert sizes[1] < 1.1 * sizes[0]


def test_columns_of_many_values_are_hashed(spark):
    from tabflow.operators.classification import classify, fit_logistic
    from tabflow.operators.features import HashedFeatures

    # Each of 100,000 made-up users answers the same way every time.
    users = spark.range(300_000).select(
        F.pmod(F.xxhash64(F.col("id") % 100_000), F.lit(10**12)).cast("string").alias("user"), F.lit(1.0).alias("x"))
    answer = F.xxhash64("user", F.lit("a")) % 2 == 0
    features = HashedFeatures(numeric=["x"], categorical=["user"], slots=1 << 20)
    rows = features.transform(users, label=answer)
    scored = classify(fit_logistic(rows, max_iter=20, penalty=1e-9), rows)
    # A user shares a slot with another one with a chance of 9%, and half of those agree.
    assert scored.where("label = prediction").count() > 0.94 * 300_000
    missing = spark.createDataFrame([(None, 2.0)], "user string, x double")
    assert features.transform(missing).first().features.numNonzeros() == 1


def test_correlations_of_wide_tables_skip_missing_pairs(spark, sf001):
    from tabflow.operators.profiling import corr_matrix, wide_corr_matrix
    from tabflow.plans import bank

    def table(df):
        return {(r.a, r.b): r.r for r in df.collect()}

    calls = spark.read.parquet(f"{sf001}/bank_calls.parquet").withColumns({
        "age": F.when(F.col("call_id") % 3 > 0, F.col("age")),
        "euribor3m": F.when(F.col("call_id") % 5 > 0, F.col("euribor3m")).otherwise(float("nan")),
        "big": 1.7e9 + F.col("duration") / 100, "constant": F.lit(7.1), "empty": F.lit(None).cast("double"),
        "half": F.when(F.col("call_id") % 3 > 0, F.lit(2.5)).otherwise(F.col("duration"))})
    cols = [*bank.NUMERIC, "big", "constant", "empty", "half"]
    for nulls in ("skip", "zero"):
        plain, wide = table(corr_matrix(calls, cols, nulls)), table(wide_corr_matrix(calls, cols, nulls))
        assert set(plain) == set(wide)
        for pair, r in plain.items():
            assert wide[pair] == (None if r is None else pytest.approx(r, abs=1e-6)), pair
    many = spark.range(2000).select(*[(F.rand(k) + F.col("id") / 2000 * (k % 2)).alias(f"c{k}") for k in range(200)])
    found = table(wide_corr_matrix(many, many.columns))
    assert len(found) == 40_000 and all(found[c, c] == 1 for c in many.columns)
    assert found["c1", "c3"] > 0.4 > abs(found["c0", "c2"])
    assert set(table(wide_corr_matrix(calls.limit(0), cols)).values()) == {None}
