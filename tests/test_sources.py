"""Readers and writers: globs, separators, declared types, existing targets."""

from __future__ import annotations

import os

import pytest

from tabflow.sources import read_csv, read_parquet, write_csv, write_parquet


def test_read_parquet_takes_every_file_matching_a_pattern(spark, scratch):
    df = spark.range(10).withColumnRenamed("id", "k")
    write_parquet(df.filter("k < 4"), os.path.join(scratch, "part_a.parquet"))
    write_parquet(df.filter("k >= 4"), os.path.join(scratch, "part_b.parquet"))
    write_parquet(df, os.path.join(scratch, "other.parquet"))
    got = read_parquet(spark, os.path.join(scratch, "part_*.parquet"))
    assert sorted(r.k for r in got.collect()) == list(range(10))


def test_write_parquet_refuses_an_existing_target(spark, scratch):
    path = os.path.join(scratch, "t")
    write_parquet(spark.range(3), path)
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        write_parquet(spark.range(5), path)
    assert sorted(os.listdir(path)) == before
    assert read_parquet(spark, path).count() == 3


def test_semicolon_file_with_declared_types(spark, scratch):
    path = os.path.join(scratch, "calls.csv")
    with open(path, "w") as fh:
        fh.write('call_id;age;"default";y\n1;41;"no";"yes"\n2;35;"unknown";"no"\n')
    df = read_csv(spark, path, schema="call_id long, age int, `default` string, y string", sep=";")
    assert df.dtypes == [("call_id", "bigint"), ("age", "int"), ("default", "string"), ("y", "string")]
    assert [tuple(r) for r in df.orderBy("call_id").collect()] == [(1, 41, "no", "yes"),
                                                                    (2, 35, "unknown", "no")]


def test_declared_types_go_to_the_columns_named_in_the_header(spark, scratch):
    path = os.path.join(scratch, "swapped.csv")
    with open(path, "w") as fh:
        fh.write("b;a\nx;1\n")
    df = read_csv(spark, path, schema="a int, b string", sep=";")
    assert [tuple(r) for r in df.collect()] == [(1, "x")] and df.columns == ["a", "b"]


def test_csv_round_trip_of_a_table_keeps_every_row(spark, sf001, scratch):
    table = spark.read.parquet(f"{sf001}/passengers.parquet")
    path = write_csv(table, os.path.join(scratch, "p"))
    back = read_csv(spark, path, schema=table.schema)
    assert back.count() == table.count()
    assert back.exceptAll(table).count() == 0
