"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other, and each model sees the
probabilities of the earlier categories besides the text.  So that a later model
learns from probabilities as good as those it will meet, the earlier ones are
predicted out of fold during training: every document by a model that was fitted
without it.

Features are the words and word beginnings that tell a category apart most; Spark
counts them over a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from math import sqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType

from tabflow.session import materialize
from tabflow.sources import read_table

SAMPLE = 8_000  # labelled documents that the models learn from
FEATURES = 512
FOLDS = 5
PREFIX = 5  # letters of a word's beginning
RIDGE = 1.0
STEPS = 100
SURPRISE = 3.5  # standard deviations by which a term's frequency must differ

_WORD = re.compile(r"[^\W\d_]+")


class Chain(NamedTuple):
    """Terms with their feature numbers, and for each category its name, weights and threshold.

    Weights are those of the terms, of the earlier categories' log-odds, and a constant.
    """

    terms: dict[str, int]
    categories: list[str]
    weights: list[np.ndarray]
    thresholds: list[float]


def text_terms(text: str | None) -> set[str]:
    """Words of a text in lower case, and the beginnings of longer words, marked with a star."""
    words = set(_WORD.findall(text.lower())) if text else set()
    return words | {w[:PREFIX] + "*" for w in words if len(w) >= PREFIX}


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic regression; ``step`` inverts a bound of the curvature, so it only improves."""
    w = np.zeros(x.shape[1], x.dtype)
    penalty = np.full(x.shape[1], RIDGE, x.dtype)
    penalty[-1] = 1e-3
    ahead, pace = w, 1.0
    for _ in range(STEPS):
        slope = x.T @ (y - _probability(x @ ahead)) - penalty * ahead
        new, next_pace = ahead + step @ slope, (1 + sqrt(1 + 4 * pace * pace)) / 2
        ahead, w, pace = new + (new - w) * ((pace - 1) / next_pace), new, next_pace
    return w


def _threshold(odds: np.ndarray, y: np.ndarray) -> float:
    """Log-odds above which documents are flagged: the cut with the best F1 score, in the middle of its gap."""
    order = np.argsort(-odds)
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + max(y.sum(), 1))
    f1[:-1][odds[order][:-1] == odds[order][1:]] = 0  # equal scores can't be parted
    best = int(f1.argmax())
    return float(odds[order[best:best + 2]].mean())


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample: int = SAMPLE,
              doc_id: str = "doc_id", text: str = "text") -> Chain:
    """Fit the chain from ``labels``: a ``doc_id`` and a 0/1 column for each category, in chain order.

    Labels with a NULL are left out; of labels that repeat an id, the largest
    values count.  About ``sample`` labelled documents are used, chosen by a hash
    of their ids, so the fit is repeatable; folds go by text, so copies share one.
    A category that all labels agree on gets that answer for every document, and the
    answer is no if there are no labels.
    """
    categories = list(categories)
    known = labels.dropna(subset=["doc_id", *categories]).groupBy(F.col("doc_id").alias("_id")).agg(
        *[F.max(c).cast("int").alias(f"_{k}") for k, c in enumerate(categories)])
    share = min(1.0, sample / max(1, known.count()))
    place = F.xxhash64("_id") / F.lit(2.0 ** 64) + 0.5
    marks = [f"_{k}" for k in range(len(categories))]
    terms = F.pandas_udf(lambda texts: pd.Series([sorted(text_terms(t)) for t in texts]), ArrayType(StringType()))
    chosen = materialize(
        docs.select(F.col(f"`{doc_id}`").alias("_id"), F.col(f"`{text}`").alias("_text"))
        .where(place < share).join(known, "_id")
        .select(F.pmod(F.xxhash64("_text", F.lit(1)), F.lit(FOLDS)).cast("int").alias("fold"), *marks,
                terms("_text").alias("terms")))
    counts = chosen.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(m), F.lit(0)) for m in marks]).first()
    n, positives = counts[0], counts[1:]
    varied = {m: p for m, p in zip(marks, positives) if 0 < p < n}
    number = {t: k for k, t in enumerate(_telling_terms(chosen, varied, n))}
    features = F.pandas_udf(
        lambda found: pd.Series([[number[t] for t in terms if t in number] for terms in found]),
        ArrayType(IntegerType()))
    rows = chosen.select("fold", *marks, features("terms").alias("hit")).toPandas()
    rows = rows.sort_values(["fold", *marks, "hit"], key=lambda c: c.map(str)).reset_index(drop=True)
    x = np.zeros((n, len(number) + len(categories)), np.float32)
    x[np.repeat(np.arange(n), rows["hit"].map(len)), np.concatenate([[], *rows["hit"]]).astype(int)] = 1
    fold = rows["fold"].to_numpy()
    weights, thresholds = [], []
    for k, mark in enumerate(marks):
        if mark not in varied:
            answer = 10.0 if n and positives[k] else -10.0
            x[:, len(number) + k] = answer / 10
            weights.append(np.array([0] * (len(number) + k) + [answer], np.float32))
            thresholds.append(0.0)
            continue
        y = rows[mark].to_numpy(np.float32)
        used = np.column_stack((x[:, :len(number) + k], np.ones(n, np.float32)))
        step = np.linalg.inv(used.T @ used / 4 + RIDGE * np.eye(used.shape[1], dtype=np.float32))
        odds = np.zeros(n, np.float32)
        for f in np.unique(fold):
            odds[fold == f] = used[fold == f] @ _fit(used[fold != f], y[fold != f], step)
        x[:, len(number) + k] = np.clip(odds, -10, 10) / 10
        weights.append(_fit(used, y, step))
        thresholds.append(_threshold(odds, y))
    return Chain(number, categories, weights, thresholds)


def _telling_terms(chosen: DataFrame, positives: dict[str, int], n: int) -> list[str]:
    """The terms whose frequency differs most between documents with and without a category."""
    if not positives:
        return []
    marks = list(positives)
    counted = materialize(
        chosen.select(*marks, F.explode("terms").alias("term")).groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(m) for m in marks]).where(F.col("n") >= 3))
    found: set[str] = set()
    for mark, total in positives.items():
        expected = F.col("n") * total / n
        surprise = F.abs(F.col(mark) - expected) / F.sqrt(expected + 1)
        telling = counted.where(surprise >= SURPRISE).orderBy(F.desc(surprise), "term")
        found |= {r.term for r in telling.limit(FEATURES // len(marks)).collect()}
    return sorted(found)


def chain_odds(chain: Chain, text: str | None) -> list[float]:
    """Log-odds of each category for one text, in chain order."""
    hit = [chain.terms[t] for t in text_terms(text) if t in chain.terms]
    earlier: list[float] = []
    for w in chain.weights:
        odds = w[hit].sum() + w[-1] + sum(a * b for a, b in zip(w[len(chain.terms):-1], earlier))
        earlier.append(float(np.clip(odds, -10, 10) / 10))
    return [10 * e for e in earlier]


def category_probabilities(text: Column, chain: Chain) -> Column:
    """Array of each category's probability; NULL and empty texts are scored as having no word."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([_probability(np.array(chain_odds(chain, t))).tolist() for t in texts])

    return F.pandas_udf(score, ArrayType(DoubleType()))(text)


def score_documents(docs: DataFrame, chain: Chain, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, p_<category>..., <last category>)``: the probabilities and the final verdict.

    Every row is scored by itself, so repeated rows repeat their result.
    """
    last = chain.categories[-1]
    limit = float(_probability(np.array(np.clip(chain.thresholds[-1], -9.9, 9.9))))
    scored = docs.select(F.col(f"`{doc_id}`").alias("doc_id"),
                         category_probabilities(F.col(f"`{text}`"), chain).alias("p"))
    return scored.select(
        "doc_id", *[F.col("p")[k].alias(f"p_{c}") for k, c in enumerate(chain.categories)],
        (F.col("p")[len(chain.categories) - 1] >= limit).alias(last))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``(doc_id, p_low_quality, p_toxic, toxic)``.

    The labels hold two judgements, so the chain predicts low quality first and
    toxicity with its help.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return score_documents(docs, fit_chain(docs, labels, ("low_quality", "toxic")))
