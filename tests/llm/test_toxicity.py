"""The classifier chain on a made-up vocabulary of insults, and on held-out documents."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from tabflow.llm.toxicity import fit_chain, score_documents, text_terms


def made_up(n, seed):
    """Texts made up for the test: some rude, and some of those also threatening."""
    rng = random.Random(seed)
    texts, marks = [], []
    for i in range(n):
        rude = rng.random() < 0.25
        threat = rude and rng.random() < 0.5
        words = rng.choices([f"word{k}" for k in range(200)], k=rng.randint(5, 60))
        words += rng.sample(["grobian", "grobianisch", "lout", "oaf"], 2) if rude else []
        words += ["beware"] if threat else []
        rng.shuffle(words)
        texts.append((i, " ".join(words)))
        marks.append((i, int(rude), int(threat)))
    return texts, marks


def test_chain_separates_categories(spark):
    texts, marks = made_up(1200, 1)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame(marks[:800] + [(900, None, 1), (0, *marks[0][1:])], "doc_id long, rude int, threat int")
    chain = fit_chain(docs, labels, ("rude", "threat"))
    got = {r.doc_id: r for r in score_documents(docs, chain).collect()}
    wrong = sum(got[i].threat != bool(threat) or (got[i].p_rude >= 0.5) != bool(rude)
                for i, rude, threat in marks[800:])
    assert wrong <= 4
    again = fit_chain(docs.repartition(3), labels, ("rude", "threat"))
    assert again.terms == chain.terms and abs(again.weights[1] - chain.weights[1]).max() < 1e-3


def test_odd_rows(spark):
    texts, marks = made_up(300, 2)
    odd = [(None, "lout oaf"), (1000, None), (1001, ""), (1002, "word1 " * 200_000 + "grobian oaf"), (1002, "word1")]
    docs = spark.createDataFrame(texts + odd, "doc_id long, text string").withColumn("rude", F.lit("clash"))
    labels = spark.createDataFrame(marks, "doc_id long, rude int, threat int")
    chain = fit_chain(docs, labels, ("rude",))
    rows = score_documents(docs, chain).collect()
    assert len(rows) == 305 and rows[-5].rude and rows[-2].rude
    assert not (rows[-4].rude or rows[-3].rude or rows[-1].rude)
    assert score_documents(docs.limit(0), chain).count() == 0
    for agreed, answer in (("rude = 0", False), ("rude = 1", True), ("rude = 7", False)):  # the last leaves none
        one_sided = fit_chain(docs, labels.where(agreed), ("threat", "rude"))
        assert {r.rude for r in score_documents(docs, one_sided).collect()} == {answer}
    assert text_terms("Ab Grobianisch_x 12") == {"ab", "grobianisch", "x", "grobi*"}


def test_held_out_documents(spark, sf001):
    # Of the languages in this small table, only English has enough toxic documents to learn from.
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("lang = 'en'")
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select("doc_id", "toxic").join(
        docs.select("doc_id"), "doc_id")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    chain = fit_chain(docs, labels.where(~held), ("toxic",))
    truth = {r.doc_id: bool(r.toxic) for r in labels.where(held).collect()}
    found = {r.doc_id: r.toxic for r in score_documents(docs, chain).collect()}
    caught = sum(found[i] for i, toxic in truth.items() if toxic)
    false = sum(found[i] for i, toxic in truth.items() if not toxic)
    assert caught >= 0.8 * sum(truth.values()) and false <= 0.02 * len(truth)
