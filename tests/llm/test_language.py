"""Language identification: codes, n-gram counts and held-out accuracy."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tabflow.llm import language
from tabflow.llm.language import codewords, document_languages, fit_languages, guess, identify, ngram_counts


def test_codewords_tell_languages_apart():
    assert codewords(4).shape == (4, 7)
    for n in (2, 3, 4, 6, 9, 40):
        code = codewords(n).astype(int)
        distance = (code[:, None] != code[None, :]).sum(axis=2)
        assert distance[~np.eye(n, dtype=bool)].min() >= max(1, code.shape[1] // 6)
        assert all(len(set(column)) == 2 for column in code.T)


def test_counts_do_not_depend_on_chunks(monkeypatch):
    text = "Äpfel, Birnen & 42 Nüsse " * 50
    whole = ngram_counts(text)
    assert whole.sum() == 3 * (len(" äpfel birnen nüsse" * 50) + 2) - 3
    monkeypatch.setattr(language, "_CHUNK", 100)
    assert (ngram_counts(text) == whole).all()
    assert ngram_counts("12 34 _ ²") is None and ngram_counts("") is None and ngram_counts(None) is None


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang", "text")
    found = document_languages(spark, sf001).join(truth, "doc_id").collect()
    held = [r for r in found if r.held_out]
    assert len(found) == truth.count() and 0.15 * len(found) < len(held) < 0.35 * len(found)
    right = sum(r.lang_pred == r.lang for r in held)
    assert right >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate(
        [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("le chien et le chat", "fr"),
         ("no language", None), (None, "en"), ("123", "de")] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    model = fit_languages(docs)
    assert model.languages == ["de", "en", "fr"]
    got = docs.select("text", identify(F.col("text"), model).alias("f")).collect()
    assert {r.text: r.f.lang for r in got if r.text and "no" not in r.text} == {
        "the cat and the dog": "en", "der Hund und die Katze": "de", "le chien et le chat": "fr", "123": "und"}
    assert {r.f.lang for r in got if r.text is None} == {"und"}
    assert guess(model, "und die Katze " * 100_000)[0] == "de"
    assert guess(fit_languages(docs.where("lang = 'en'")), "anything")[0] == "en"
    assert guess(fit_languages(docs.limit(0)), "anything") == ("und", 0.0, True)
