"""Jobs that number rows, in a session that leaves the number of shuffle partitions to Spark."""

from __future__ import annotations

import pytest

from tabflow.plans import bank, mushrooms, passengers, startups

pytestmark = pytest.mark.usefixtures("default_partitions")


def test_call_ranking(spark, scratch):
    own = {bank.KEY: "id", "y": "IF(id % 3 = 0, 'yes', 'no')"}
    own |= {c: f"CAST(pmod(hash(id, '{c}'), 50) AS DOUBLE)" for c in bank.NUMERIC}
    spark.range(400).selectExpr(*[
        f"{own.get(c, 'CONCAT("v", id % 2)')} AS `{c}`" for c in bank.FILE_SCHEMA.names
    ]).write.parquet(f"{scratch}/bank_calls.parquet")
    rows = sorted(bank.bank_call_ranking(spark, scratch).collect())
    assert [r.decile for r in rows] == list(range(1, 11))
    assert max(r.n for r in rows) - min(r.n for r in rows) <= 1
    assert rows[-1].cum_yes_share == 1


def test_category_index(spark, scratch):
    names = [mushrooms.CLASS, *mushrooms.ATTRIBUTES]
    spark.createDataFrame([[v] * len(names) for v in "abbccc"], ", ".join(f"`{c}` string" for c in names)
                          ).write.parquet(f"{scratch}/mushrooms.parquet")
    rows = mushrooms.mushroom_category_index(spark, scratch).collect()
    assert sorted((r.column_name, r.idx, r.value, r.n) for r in rows) == sorted(
        (c, i, v, 3 - i) for c in names for i, v in enumerate("cba"))


def write_startups(spark, folder):
    states = ["x", "x", "x", "y", "y", "z"] * 4  # ranks 0, 1 and 2
    rows = [(k, float(k), float(k * k % 7), float(k * k * k % 11), s, 5.0 + 2 * k + 10 * "xyz".index(s))
            for k, s in enumerate(states)]
    spark.createDataFrame(rows, "startup_id long, rd_spend double, Administration double, marketing_spend double, "
                                "State string, Profit double").write.parquet(f"{folder}/startups.parquet")


def test_profit_by_state_rank(spark, scratch):
    write_startups(spark, scratch)
    found = [r.coefficient for r in startups.startup_profit_index_regression(spark, scratch).collect()]
    assert sorted(found) == pytest.approx([0, 0, 2, 5, 10], abs=1e-6)


def test_state_one_hot(spark, scratch):
    write_startups(spark, scratch)
    found = {(r.State, tuple(r.state_vec)) for r in startups.startup_state_one_hot(spark, scratch).collect()}
    assert found == {("x", (1, 0)), ("y", (0, 1)), ("z", (0, 0))}


def test_encoded_passengers(spark, scratch):
    spark.createDataFrame(
        [(1, 0, 3, "m", 20.0, 1, 0, 7.0, "S"), (2, 1, 1, "m", 30.0, 0, 2, 9.0, "S"), (3, 1, 2, "f", 40.0, 0, 0, 8.0, "C")],
        "PassengerId long, Survived int, Pclass int, Sex string, Age double, SibSp int, Parch int, Fare double, "
        "Embarked string").write.parquet(f"{scratch}/passengers.parquet")
    found = {r.PassengerId: r.features for r in passengers.titanic_encoded_features(spark, scratch).collect()}
    assert found == {1: [3, 1, 20, 1, 0, 7, 1], 2: [1, 1, 30, 0, 2, 9, 1], 3: [2, 0, 40, 0, 0, 8, 0]}
