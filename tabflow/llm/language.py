"""Language identification with error-correcting output codes.

Every language has a codeword.  For each bit, a binary classifier over hashed
character n-grams tells the languages whose codewords have it set from the
others.  A text gets the language whose codeword has the smallest loss under the
classifiers' margins, so a few wrong bits do no harm; if the runner-up is almost
as near, the text is flagged as ambiguous.

The classifiers are linear, with log-ratios of n-gram frequencies as weights.
The frequencies come from a bounded sample of the labelled documents, counted by
Spark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from tabflow.sources import read_table

BUCKETS = 1 << 15
SAMPLE = 20_000  # labelled documents of each language that the n-grams are counted in
EVIDENCE = 60  # n-grams that count in full; those of longer texts are not independent
AMBIGUOUS = 0.8  # scores below this are flagged
UNDETERMINED = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_FACTORS = np.array([2654435761, 2246822519, 3266489917], np.uint32)
_CHUNK = 1 << 20

GUESS = StructType([
    StructField("lang", StringType()), StructField("score", DoubleType()),
    StructField("ambiguous", BooleanType()),
])


class LanguageModel(NamedTuple):
    """Languages, their codewords of -1 and 1, and the n-gram weights of each bit."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each bucket is hit by the text's runs of one to three letters; None without letters.

    Case is ignored; whatever is not a letter counts as one space.
    """
    if not text:
        return None
    letters = _NOT_LETTERS.sub(" ", text.lower())
    if not any(map(str.isalpha, letters)):
        return None
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(codes), _CHUNK):
        part = codes[at:at + _CHUNK + 2]  # the last n-grams reach into the next part
        hashed = np.zeros(len(part), np.uint32)
        for n, factor in enumerate(_FACTORS):
            hashed = (hashed[:len(part) - n] + part[n:] * factor) * np.uint32(2654435769)
            own = hashed[:_CHUNK]
            counts += np.bincount(own >> np.uint32(17), minlength=BUCKETS)
    return counts


def codewords(n: int, seed: int = 1) -> np.ndarray:
    """A codeword of -1 and 1 for each of ``n`` languages.

    Up to six languages get every way to tell them apart; more get random codes,
    long enough that any two differ in about half of their bits.
    """
    if n < 2:
        return np.ones((n, 1), np.int8)
    if n <= 6:
        columns = [(1, *rest) for rest in product((-1, 1), repeat=n - 1) if -1 in rest]
        return np.array(columns, np.int8).T
    rng = np.random.default_rng(seed)
    bits = 15 + 4 * int(np.ceil(np.log2(n)))
    half = np.where(np.arange(n) % 2, 1, -1)
    return np.array([rng.permutation(half) for _ in range(bits)], np.int8).T


def fit_languages(labelled: DataFrame, sample: int = SAMPLE, doc_id: str = "doc_id", text: str = "text",
                  lang: str = "lang") -> LanguageModel:
    """Learn from labelled documents; those without a language are left out.

    About ``sample`` documents of each language are used, chosen by a hash of
    their ids, so the model is the same each time.
    """
    rows = labelled.where(F.col(f"`{lang}`").isNotNull()).select(
        F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang"))
    shares = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "share", F.lit(float(sample)) / F.col("n")).drop("n")
    place = (F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, body in zip(batch["lang"], batch["text"]):
                found = ngram_counts(body)
                if found is not None:
                    totals[name] = totals[name] + found if name in totals else found
        for name, found in totals.items():
            hit = np.flatnonzero(found)
            yield pd.DataFrame({"lang": name, "bucket": hit, "n": found[hit]})

    chosen = rows.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("lang", "text")
    counted = (
        chosen.mapInPandas(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, counted["lang"]), counted["bucket"]] = counted["n"]
    if not languages:
        return LanguageModel([], np.ones((0, 1), np.int8), np.zeros((BUCKETS, 1), np.float32))
    frequency = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    codes = codewords(len(languages))
    weights = np.zeros((BUCKETS, codes.shape[1]), np.float32)
    if len(languages) > 1:
        for bit, word in enumerate(codes.T):
            weights[:, bit] = np.log(frequency[word > 0].mean(axis=0) / frequency[word < 0].mean(axis=0))
    return LanguageModel(languages, codes, weights)


def guess(model: LanguageModel, text: str | None) -> tuple[str, float, bool]:
    """Language of one text, the confidence from 0 to 1, and whether it is ambiguous."""
    counts = ngram_counts(text)
    if counts is None or not model.languages:
        return UNDETERMINED, 0.0, True
    total = counts.sum()
    hit = np.flatnonzero(counts)
    margins = counts[hit] @ model.weights[hit] * (min(total, EVIDENCE) / total)
    losses = np.logaddexp(0, -model.codewords * margins).sum(axis=1)
    best = int(losses.argmin())
    # Half of the bits tell any two codewords apart, so losses are put on the scale of one of them.
    score = 1 / np.exp((losses[best] - losses) * 2 / model.codewords.shape[1]).sum()
    return model.languages[best], float(score), bool(score < AMBIGUOUS)


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``(lang, score, ambiguous)``; ``und`` with score 0 for NULL and texts without a letter."""

    def guesses(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([guess(model, t) for t in texts], columns=["lang", "score", "ambiguous"])

    return F.pandas_udf(guesses, GUESS)(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document: ``(doc_id, held_out, lang_pred, score, ambiguous)``.

    A quarter of the documents, chosen by a checksum of their ids, is held out
    of training.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")
