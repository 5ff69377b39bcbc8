"""Laws of the jobs without reference SQL, checked on the sf0.01 tables."""

from __future__ import annotations

import glob
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabflow.operators import classification
from tabflow.operators.features import FeatureSpec, assign_split, prepare
from tabflow.operators.profiling import class_shares
from tabflow.plans import bank, housing, mushrooms, passengers, startups
from tabflow.sources import read_parquet, read_table
from tabflow.streaming import drain, stream_parquet


def table(data_dir: str, name: str):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pandas()


def test_stage_shards_writes_eight_files_once(spark, sf001, scratch):
    out = os.path.join(scratch, "shards")
    staged = mushrooms.mushroom_stage_shards(spark, sf001, out_path=out)
    files = glob.glob(os.path.join(out, "*.parquet"))
    assert len(files) == 8
    n = table(sf001, "mushrooms").shape[0]
    for f in files:
        assert abs(pq.ParquetFile(f).metadata.num_rows - n / 8) <= 0.01 * n + 100
    assert staged.columns[0] == "answer" and staged.count() == n
    before = sorted(os.listdir(out))
    with pytest.raises(Exception):
        mushrooms.mushroom_stage_shards(spark, sf001, out_path=out)
    assert sorted(os.listdir(out)) == before


def test_stage_shards_collision_writes_nothing(spark, scratch):
    df = spark.createDataFrame([("p", "x", "y")], "`class` string, `a-b` string, a_b string")
    out = os.path.join(scratch, "never")
    with pytest.raises(ValueError, match="a-b"):
        mushrooms.stage_shards(df, out)
    assert not os.path.exists(out)


def test_shard_sizes_query(spark, sf001):
    rows = mushrooms.mushroom_shard_sizes(spark, sf001).collect()
    n = table(sf001, "mushrooms").shape[0]
    assert sorted(r.shard for r in rows) == list(range(8))
    assert sum(r.n for r in rows) == n
    assert all(abs(r.n - n / 8) <= 0.01 * n + 100 for r in rows)


def test_prediction_counts_cover_the_test_part(spark, sf001):
    counts = mushrooms.mushroom_prediction_counts(spark, sf001).collect()
    acc = {r.split: r.n for r in mushrooms.mushroom_holdout_accuracy(spark, sf001).collect()}
    assert sum(r.n for r in counts) == acc["test"]
    assert {r.prediction for r in counts} <= {"p", "e"}


def test_split_label_counts_match_the_classifier_split(spark, sf001):
    rows = passengers.titanic_split_label_counts(spark, sf001).collect()
    test_n = passengers.titanic_survival_classification(spark, sf001).first().n
    assert sum(r.n for r in rows if r.split == "test") == test_n
    kept = table(sf001, "passengers").dropna(subset=passengers.USED)
    assert sum(r.n for r in rows) == len(kept)


def test_house_regression_metrics_and_scenario(spark, sf001):
    pdf = table(sf001, "housing")
    x, y = pdf[housing.FEATURES].to_numpy(float), pdf["Price"].to_numpy(float)
    a = np.column_stack([np.ones(len(y)), x])
    beta = np.linalg.lstsq(a, y, rcond=None)[0]
    sse = float(((y - a @ beta) ** 2).sum())
    r = housing.house_price_regression(spark, sf001).first()
    assert r.n == len(y)
    assert r.mse == pytest.approx(sse / len(y), rel=1e-6)
    assert r.r2 == pytest.approx(1 - sse / float(((y - y.mean()) ** 2).sum()), rel=1e-6)
    scenario = np.array([1.0, *[housing.SCENARIO[c] for c in housing.FEATURES]])
    assert r.scenario_price == pytest.approx(scenario @ beta, rel=1e-6)
    resid = housing.house_price_residuals(spark, sf001).collect()
    assert abs(np.mean([q.residual for q in resid])) < 1e-3 * np.std(y)


def test_startup_residuals_both_parts(spark, sf001):
    rows = startups.startup_profit_residuals(spark, sf001).collect()
    assert {r.split for r in rows} == {"train", "test"}
    assert all(r.residual == pytest.approx(r.Profit - r.prediction) for r in rows)
    train = [r.residual for r in rows if r.split == "train"]
    assert abs(np.mean(train)) < 1e-6 * np.std([r.Profit for r in rows])


def test_fit_history_reports_the_solver(spark, sf001):
    rows = housing.house_price_fit_history(spark, sf001).collect()
    assert rows and rows[0].solver == "normal" and rows[0].total_iterations >= 0


CODES = st.sampled_from(["p", "e", "P", "E ", "x", None])


@settings(max_examples=25, deadline=None)
@given(st.lists(CODES, max_size=40))
def test_class_shares_match_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    r = class_shares(df, "c", mushrooms.CLASSES).first()
    known = [v for v in values if v is not None]
    assert r.total == len(known)
    if not values:
        assert r.n_p is None and r.pct_p is None
        return
    assert r.n_p == known.count("p") and r.n_e == known.count("e")
    for n, pct in ((r.n_p, r.pct_p), (r.n_e, r.pct_e)):
        if not known:
            assert pct is None
        else:
            assert pct == ((20000 * n + len(known)) // (2 * len(known))) / 100


def test_arriving_calls_are_scored_once_by_the_saved_model(spark, sf001, scratch):
    calls = read_table(spark, sf001, "bank_calls")
    model = bank.save_response_model(calls, os.path.join(scratch, "model"))
    arriving, scored, state = (os.path.join(scratch, name) for name in ("arriving", "scored", "state"))
    for part in ("call_id % 3 = 0", "call_id % 3 > 0"):  # a stop and a restart in between
        calls.filter(part).write.mode("append").parquet(arriving)
        drain(bank.score_arriving_calls(stream_parquet(spark, arriving, calls.schema), model, scored, state))
    rows = read_parquet(spark, scored)
    assert rows.count() == rows.select("call_id").distinct().count() == calls.count()
    assert rows.filter("probability between 0 and 1 and (prediction = 'yes') = (probability > 0.5)").count() == calls.count()
    test = assign_split(rows, ["call_id"], seed=bank.SEED).filter("split = 'test'")
    want = {(r.label, r.prediction): r.n for r in bank.bank_pca_classification(spark, sf001).collect()}
    assert {(r.label, r.prediction): r["count"] for r in test.groupBy("label", "prediction").count().collect()} == want


def test_call_ranking_covers_the_test_part_in_tenths(spark, sf001):
    rows = sorted(bank.bank_call_ranking(spark, sf001).collect())
    assert [r.decile for r in rows] == list(range(1, 11))
    assert max(r.n for r in rows) - min(r.n for r in rows) <= 1
    shares = [r.cum_yes_share for r in rows]
    assert shares == sorted(shares) and shares[-1] == 1.0
    assert rows[0].yes_share > rows[-1].yes_share


def test_specimens_of_unknown_class_are_set_aside_as_they_came(spark, sf001, scratch):
    loaded, aside = os.path.join(scratch, "loaded"), os.path.join(scratch, "aside")
    result = mushrooms.mushroom_clean_load(spark, sf001, loaded, aside)
    valid = result.filter("valid").drop("valid")
    assert valid.exceptAll(read_parquet(spark, loaded)).count() == 0
    assert read_parquet(spark, aside).count() == result.filter("not valid").count()
    assert read_parquet(spark, loaded).count() == valid.count()


def test_logistic_fit_ends_at_the_optimum(spark):
    rows = [(float((3 * k + k % 5) % 11 > 5), float(k % 7), float(k % 4)) for k in range(200)]
    df = prepare(spark.createDataFrame(rows, "y double, a double, b double"),
                 FeatureSpec().add_numeric("a", "b"), F.col("y"))
    model = classification.fit_logistic(df)
    w, c = model.coefficients.toArray(), model.intercept
    gaps = [(y - 1 / (1 + math.exp(-(c + w[0] * a + w[1] * b))), a, b) for y, a, b in rows]
    for slope in (sum(g for g, _, _ in gaps), sum(g * a for g, a, _ in gaps), sum(g * b for g, _, b in gaps)):
        assert abs(slope) / len(rows) < 1e-5
    with pytest.warns(RuntimeWarning, match="not converged"):
        classification.fit_logistic(df, max_iter=1)
