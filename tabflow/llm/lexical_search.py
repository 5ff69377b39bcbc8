"""Ranked lexical search by MaxScore with bounds for pairs of terms.

A first pass counts, for every document, the terms that the queries use, and how
frequent they are in the whole corpus.  The counts are stored on the shared files.
A second pass reads them in segments of some thousand documents.  For each segment it
makes the lists of documents and impacts of each term, the highest impact, and for
pairs of terms that stand together in a query the highest joint impact of a document
that has both.

A query then adds up the lists of its rarest terms only.  Two terms never add more
than their joint maximum, or the larger of their own ones, so the bound on what the
frequent terms can still add is lower than the sum of their maxima, and most
documents are ruled out before the long lists are looked up.  Every task keeps the best
documents it has seen, and Spark ranks those of all tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil, floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.session import scratch_path
from tabflow.sources import read_table, write_parquet

BEST = 10
ITEMS = 2000  # queries answered in one pass over the documents
SCALE = 1_000_000_000
#: Smoothing of term counts, and the share (percent) of a document's relative length in it.
SMOOTHING, LENGTH_SHARE = 8, 90
NO_ID = (1 << 63) - 1

#: ASCII letters and digits and all bytes of other characters make up terms; the rest parts them.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order, with A-Z in lower case."""
    return text.translate(_FOLD).split() if text else []


class Query(NamedTuple):
    """Numbers of a query's terms, the most frequent first."""

    number: int
    terms: list[int]

    @property
    def pairs(self) -> list[tuple[int, int]]:
        return list(zip(self.terms[::2], self.terms[1::2]))


class Segment:
    """Lists of documents and impacts for each term, and joint maxima for pairs of terms."""

    def __init__(self, documents: np.ndarray, term: np.ndarray, impact: np.ndarray, size: int, n_terms: int):
        order = np.argsort(term, kind="stable")
        self.size, self.documents, self.impacts = size, documents[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        held = self.starts[:-1] < self.starts[1:]
        if held.any():
            self.most[held] = np.maximum.reduceat(self.impacts, self.starts[:-1][held])
        self.joint: dict[tuple[int, int], int] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.documents[part], self.impacts[part]

    def add_pair(self, pair: tuple[int, int]) -> None:
        """Store the highest joint impact of the documents that have both terms."""
        if pair in self.joint:
            return
        (docs, own), (others, impacts) = sorted(map(self.postings, pair), key=lambda p: len(p[0]))
        if not len(docs):
            self.joint[pair] = 0
            return
        at = np.minimum(np.searchsorted(others, docs), len(others) - 1)
        self.joint[pair] = int(np.max((own + impacts[at])[others[at] == docs], initial=0))

    def bounds(self, query: Query) -> list[int]:
        """The most that the query's first 0, 1, 2, ... terms can add to a document's score."""
        found, pairs = [0], 0
        for k, term in enumerate(query.terms):
            most = int(self.most[term])
            found.append(pairs + most)
            if k % 2:
                first = query.terms[k - 1]
                pairs += max(self.joint[first, term], int(self.most[first]), most)
                found[-1] = pairs
        return found

    def search(self, query: Query, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with a score of at least ``least``, and their scores."""
        bounds = self.bounds(query)
        needed = len(query.terms)  # documents without any of the terms from here on score too little
        while needed and bounds[needed] >= least:
            needed -= 1
        scores = np.zeros(self.size, np.int64)
        for term in query.terms[needed:]:
            docs, impacts = self.postings(term)
            scores[docs] += impacts
        found = np.flatnonzero(scores + bounds[needed] >= least)
        found = found[scores[found] > 0]
        for k in range(needed - 1, -1, -1):
            docs, impacts = self.postings(query.terms[k])
            if len(docs) and len(found):
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                scores[found] += np.where(docs[at] == found, impacts[at], 0)
                found = found[scores[found] + bounds[k] >= least]
        return found, scores[found]


def _best(scores: np.ndarray, ids: np.ndarray, best: int) -> np.ndarray:
    """Places of the highest scores, equal ones by ascending id."""
    if len(scores) > best:
        near = np.flatnonzero(scores >= np.partition(scores, -best)[-best])
        return near[np.lexsort((ids[near], -scores[near]))][:best]
    return np.lexsort((ids, -scores))


def _rank(docs: DataFrame, items: list[tuple[int, set[bytes]]], best: int) -> DataFrame:
    """``(number, doc_id, score)``: candidates of all tasks for items ``(number, terms)``."""
    spark = docs.sparkSession
    vocabulary = {t: k for k, t in enumerate(sorted(set().union(*(found for _, found in items))))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, used, times, ends = [], [], [], [0]
            for text in batch.column("text"):
                found = terms(text.as_py())
                counted = Counter(found)
                own = counted.keys() & vocabulary.keys()
                sizes.append(len(found))
                used += [vocabulary[t] for t in own]
                times += [counted[t] for t in own]
                ends.append(len(used))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(used, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], ["doc_id", "n", "terms", "times"])

    counted = spark.read.parquet(write_parquet(
        docs.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>"),
        scratch_path(spark, "term-counts")))
    n_docs, n_terms = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect():
        held[r.term] = r.n
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    queries = [Query(number, sorted((vocabulary[t] for t in found), key=lambda t: (weights[t], t)))
               for number, found in items]
    pairs = {p for q in queries for p in q.pairs}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = [np.zeros(0, np.int64) for _ in queries]
        ids = [np.zeros(0, np.int64) for _ in queries]
        for batch in batches:
            sizes = batch.column("n").to_numpy(zero_copy_only=False)
            doc_ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            listed = batch.column("terms")
            documents = np.repeat(np.arange(len(sizes)), listed.value_lengths().to_numpy(zero_copy_only=False))
            term = listed.flatten().to_numpy(zero_copy_only=False)
            times = batch.column("times").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * n_docs // max(n_terms, 1)
            impact = weights[term] * (SCALE * times // (1000 * times + SMOOTHING * length[documents]))
            segment = Segment(documents, term, impact, len(sizes), len(weights))
            for pair in pairs:
                segment.add_pair(pair)
            for k, query in enumerate(queries):
                least = int(scores[k][-1]) if len(scores[k]) == best else 1
                found, own = segment.search(query, least)
                if len(found):
                    own, found = np.append(scores[k], own), np.append(ids[k], doc_ids[found])
                    top = _best(own, found, best)
                    scores[k], ids[k] = own[top], found[top]
        numbers = np.repeat([q.number for q in queries], [len(s) for s in scores])
        found = np.concatenate(ids)
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers, pa.int32()), pa.array(found, pa.int64(), mask=found == NO_ID),
             pa.array(np.concatenate(scores), pa.int64())], ["number", "doc_id", "score"])

    return counted.mapInArrow(search, "number int, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``best`` documents for each query: ``(item_id, rank, doc_id, score)``.

    A term's weight falls with the number of documents that have it, and its impact
    grows with its count in a document, ever more slowly, the longer the document the
    slower.  Documents with no term of the query are left out; equal scores go by
    ascending id, NULL last.  NULL texts have no terms.  Query rows with the same id make
    up one query; repeated documents each have a rank.  Empty tables give no rows.

    ``queries`` are gathered on the Spark driver, some thousand at a time, and each
    time the documents are read once.
    """
    spark = docs.sparkSession
    corpus = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
                         F.col(f"`{text}`").cast("string").cast("binary").alias("text"))
    asked = queries.select(F.col(f"`{item_id}`").alias("item_id"),
                           F.col(f"`{item_text}`").cast("string").alias("text"))
    blocks = max(1, ceil(asked.count() / ITEMS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = None
    for k in range(blocks):
        own = asked.where(block == k)
        items: dict[object, set[bytes]] = {}
        for r in own.collect():
            items.setdefault(r.item_id, set()).update(terms((r.text or "").encode()))
        named = {n: key for n, (key, used) in enumerate(items.items()) if used}
        schema = f"number int, item_id {asked.schema['item_id'].dataType.simpleString()}"
        ranked = (_rank(corpus, [(n, items[key]) for n, key in named.items()], best) if named
                  else spark.createDataFrame([], "number int, doc_id long, score long"))
        ranked = ranked.join(spark.createDataFrame(list(named.items()), schema), "number").drop("number")
        found = found.union(ranked) if found else ranked
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to find where its text comes from."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
