"""Packing documents into fixed-length token sequences with little padding.

Documents are tokenized and longer ones cut, which leaves pieces of 1 to 1024
tokens.  How many sequences they need is a bin-packing problem, solved on the
number of pieces of each length, of which there are at most 1024 whatever the
size of the corpus.

Martello and Toth's dominance criteria first fix sequences that no better choice
can beat: the longest piece alone if nothing fits beside it, or with the longest
piece that fits if the two fill the sequence or no third piece could join.  That
is tried for each length from the longest down; the remainder is packed best-fit,
longest first.  Equal choices are made for whole runs of pieces
at once, so the plan is short.  Spark numbers the pieces of each length and looks
up their places in it.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.operators.relational import number_within
from tabflow.session import materialize
from tabflow.sources import read_table

SEQUENCE = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

#: How byte-level tokenizers split a text before merging bytes.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_CHUNK = 1 << 16  # characters tokenized at a time
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % _CHUNK)


def _byte_of() -> dict[str, int]:
    """The byte behind each character that byte-level vocabularies are written in.

    Printable bytes stand for themselves, the others for characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from its JSON file.

    The file's merges must be in the order of the ids they make, which is what
    lets them be applied by id; others are refused.  Added tokens, such as the
    end-of-text mark, have their own ids wherever a text contains them; those that
    take in white space or need a word's edge are refused too.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    added = spec.get("added_tokens", [])
    special = {t["content"]: t["id"] for t in added}
    if any(t.get("lstrip") or t.get("rstrip") or t.get("single_word") or " " in t["content"] for t in added):
        raise ValueError(f"{path} has added tokens that are more than plain words")
    vocabulary = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
    ids = [vocabulary[m] for m in merged]
    if ids != sorted(ids) or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
        raise ValueError(f"{path} is not a byte-level tokenizer with merges in the order of their ids")
    byte = _byte_of()
    ranks = {bytes(byte[c] for c in t): i for t, i in vocabulary.items()}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _encode(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text, handed over in parts that end between words."""
    ids: list[int] = []
    at = 0
    while at < len(text):
        end = at + _CHUNK
        if end < len(text):
            # A space between two letters always starts a word of its own.
            while end < len(text) and not (
                    text[end] == " " and text[end - 1].isalpha() and text[end + 1:end + 2].isalpha()):
                end += 1
        ids += tokenizer.encode(text[at:end], allowed_special="all")
        at = end
    return ids


def token_ids(tokenizer: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Ids of a text and the end id.

    White space is one word up to its last character, which belongs to what follows,
    unless that is nothing or an added token.  Runs too long for the tokenizer's
    regular expression are cut out by this rule.
    """
    text, at = text or "", 0
    ids: list[int] = []
    for run in _SPACES.finditer(text):
        follows = run.end() < len(text) and not text.startswith(tuple(tokenizer.special_tokens_set), run.end())
        ids += _encode(tokenizer, text[at:run.start()])
        at = run.end() - follows
        ids += tokenizer._encode_single_piece(text[run.start():at])
    return np.array([*ids, *_encode(tokenizer, text[at:]), END_ID], "<u4")


def cut_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Pieces of the tokenized documents: ``(doc_id, piece, start, length, ids_crc32)``.

    The first piece takes what the following full ones leave over.  NULL counts
    as empty, which gives one piece of the end id alone.  The file of the
    tokenizer is sent to every executor.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(SparkFiles.get(name))
        for batch in batches:
            rows = []
            for key, body in zip(batch["doc_id"], batch["text"]):
                ids = token_ids(tokenizer, body)
                first = len(ids) % length or length
                edges = [0, *range(first, len(ids) + 1, length)]
                rows += [(key, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            found = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield found.astype({"doc_id": "Int64"})

    keyed = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return keyed.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Contents of the sequences: lengths in each, and how many sequences are alike.

    ``counts`` has the number of pieces of each length.
    """
    left = {s: n for s, n in counts.items() if n}
    sizes = sorted(left)
    plan: list[tuple[tuple[int, ...], int]] = []

    def fits(room: int, taken: Counter) -> int | None:
        """The longest piece that fits into ``room`` besides those already taken."""
        k = bisect_left(sizes, room + 1) - 1
        while k >= 0 and left[sizes[k]] <= taken[sizes[k]]:
            k -= 1
        return sizes[k] if k >= 0 else None

    def fix(content: tuple[int, ...]) -> None:
        """Take as many sequences of this content as there are pieces for."""
        need = Counter(content)
        times = min(left[s] // n for s, n in need.items())
        plan.append((content, times))
        for s, n in need.items():
            left[s] -= n * times
            if not left[s]:
                del left[s]
                sizes.remove(s)

    k = len(sizes) - 1
    while k >= 0:  # the dominance criteria, for each length from the longest down
        piece = sizes[k]
        room = capacity - piece
        partner = fits(room, Counter([piece]))
        least = sizes[0]
        second = least if left[least] > 1 + (least == piece) else sizes[min(1, len(sizes) - 1)]
        if partner is None:
            fix((piece,))
        elif partner == room or least + second > room:
            fix((piece, partner))
        else:
            k -= 1
            continue
        k = bisect_left(sizes, piece + 1) - 1
    while sizes:  # best fit: fill each sequence with the longest piece that still fits
        content = [sizes[-1]]
        room, taken = capacity - sizes[-1], Counter(content)
        while (s := fits(room, taken)) is not None:
            content.append(s)
            taken[s] += 1
            room -= s
        fix(tuple(content))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Runs of pieces: length, first number among its equals, run length, first sequence, offset."""
    rows, used, sequence = [], Counter(), 0
    for content, times in plan:
        offset = 0
        for s in content:
            rows.append((s, used[s], times, sequence, offset))
            used[s] += times
            offset += s
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Within a sequence the offsets are gapless from 0.  ``pieces`` must also have
    ``doc_id`` and ``piece``; repeated rows are packed each for itself.
    """
    pieces = materialize(pieces)
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    runs = pieces.sparkSession.createDataFrame(
        _places(plan_sequences(counts, capacity)),
        "length long, first long, times long, sequence long, offset long")
    numbered = number_within(pieces, "length", [F.asc("doc_id"), F.asc("piece")], "_number", dtype="bigint")
    # Runs of one length follow on one another, so a piece's run is the one with the last start before it.
    by_length = runs.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("first", "times", "sequence", "offset"))).alias("_runs"))
    run = F.element_at(F.filter("_runs", lambda r: (r["first"] <= F.col("_number"))
                                & (F.col("_number") < r["first"] + r["times"])), 1)
    return (
        numbered.join(F.broadcast(by_length), "length").withColumn("_run", run)
        .withColumn("sequence_id", F.col("_run.sequence") + F.col("_number") - F.col("_run.first"))
        .withColumn("offset", F.col("_run.offset"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Tokenize, cut and pack: ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``."""
    return pack(cut_documents(docs, tokenizer_path, length, doc_id, text), length)


def default_tokenizer() -> str:
    """Path of the tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, one row for each piece."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
