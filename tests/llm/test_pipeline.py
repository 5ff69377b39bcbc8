"""The corpus pipeline: what each step keeps, and that the last one packs it all."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_step_takes_effect(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    made_up = [  # rows made up for the test, the credential too
        (9001, "too short", "en", "src1", 9),
        (9002, " ".join(f"word{i}" for i in range(400)) + " password=hunter2222", "en", "src1", 1),
        (9003, " ".join(f"word{i}" for i in range(400)) + " password=hunter2222", "en", "src2", 1),
        (None, None, None, None, None),
    ]
    given = docs.union(spark.createDataFrame(made_up, docs.schema))
    results = {}
    for name, step in corpus_pipeline.STAGES:
        given = step(spark, given, sf0001)
        if name != "packing":
            assert given.columns == docs.columns
        given = given.checkpoint()
        results[name] = given
    ids = {name: [r.doc_id for r in df.select("doc_id").collect()] for name, df in results.items()}
    assert {9002, 9003} < set(ids["quality_rules"]) and not {9001, None} & set(ids["quality_rules"])
    assert 9002 in ids["near_duplicates"] and 9003 not in ids["near_duplicates"]
    assert len(set(ids["near_duplicates"])) == len(ids["near_duplicates"])
    text = results["secrets"].where("doc_id = 9002").first()
    assert text.text.endswith("word399 [assign]") and text.n_chars == len(text.text)
    assert sorted(ids["secrets"]) == sorted(ids["near_duplicates"])
    assert set(ids["source_mix"]) <= set(ids["secrets"])
    packed = results["packing"].groupBy("doc_id", "piece").count().groupBy("doc_id").agg(F.max("count").alias("n"))
    assert {r.doc_id: r.n for r in packed.collect()} == {i: ids["source_mix"].count(i) for i in ids["source_mix"]}


def test_run_returns_packed_pieces(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
    assert packed.count() > 0


def test_packing_step_runs_with_default_partitions(spark, default_partitions):
    docs = spark.createDataFrame([(k, f"text {k} " * k) for k in range(1, 9)], "doc_id long, text string")
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert sorted((r.doc_id, r.piece) for r in packed) == [(k, 0) for k in range(1, 9)]
    assert {r.sequence_id for r in packed} == {0}
