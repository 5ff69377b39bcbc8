"""Fingerprints that stay close when a text is edited, by a randomised edit embedding.

A random walk reads a text: at every step it writes down the character it stands
on and then either stays or moves on, as decided by random bits that depend on
the step and the character and are the same for all texts.  Two texts that differ
by few edits fall back into step after each edit, so their written sequences
differ in few places: edit distance has become Hamming distance.

The fingerprint samples bits of that sequence, 128 to 256 places with four bits
each.  The places are nested, so fingerprints of texts of different length can be
compared.  Similar documents are found by banding: those that agree on a few
randomly chosen places become candidates, which the whole fingerprints then verify.
"""

from __future__ import annotations

import math
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

SAMPLES = 256
PERIOD = 256  # steps after which the random bits repeat
CLASSES = 8  # groups of characters with random bits of their own
SEED = 9
BAND = 6  # most sampled places in a band
BANDS = 100  # bands of a fingerprint, about; lesser likenesses take shorter bands, not more of them
RECALL = 0.99  # chance that two texts of the least likeness share a band

_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def _steps() -> tuple[np.ndarray, list[bytes]]:
    """Steps spent on a character of each class, by the step it is reached; and where four of them lead.

    Only the step modulo :data:`PERIOD` matters, so runs of four characters are
    looked up at once.
    """
    moves = np.random.default_rng(SEED).integers(0, 2, (CLASSES, PERIOD)).astype(bool)
    stay = np.zeros((CLASSES, PERIOD), np.uint8)
    for c in range(CLASSES):
        ones = np.flatnonzero(np.tile(moves[c], 2))
        at = np.arange(PERIOD)
        stay[c] = ones[np.searchsorted(ones, at)] - at + 1
    after = ((np.arange(PERIOD) + stay) % PERIOD).astype(np.uint8)
    run = np.arange(CLASSES ** 4)
    phase = np.tile(np.arange(PERIOD), (CLASSES ** 4, 1))
    for k in range(4):
        phase = after[(run // CLASSES ** k % CLASSES)[:, None], phase]
    return stay, [row.tobytes() for row in phase.astype(np.uint8)]


_STAY, _AFTER_FOUR = _steps()


def _mixed(values: np.ndarray, factor: int) -> np.ndarray:
    """Well-mixed upper bits of 32-bit values."""
    mixed = values.astype(np.uint32) * np.uint32(factor)
    return (mixed ^ (mixed >> np.uint32(15))) * np.uint32(2246822519)


def walk(codes: np.ndarray) -> np.ndarray:
    """Step at which the walk reaches each character, and the step after the last one."""
    n = len(codes)
    classes = np.zeros(-(-n // 4) * 4, np.int64)
    classes[:n] = _mixed(codes, 2654435761) >> np.uint32(29)
    fours = classes.reshape(-1, 4)
    runs = (fours @ np.array([1, CLASSES, CLASSES ** 2, CLASSES ** 3])).tolist()
    phase, after = 0, _AFTER_FOUR
    reached = np.array([0] + [phase := after[run][phase] for run in runs], np.int64)[:-1]
    stays = np.zeros(fours.shape, np.int64)
    for k in range(4):
        stays[:, k] = _STAY[fours[:, k], reached]
        reached = (reached + stays[:, k]) % PERIOD
    return np.concatenate(([0], np.cumsum(stays.ravel()[:n])))


def _chosen_half(level: int, places: np.ndarray) -> np.ndarray:
    """Which of the two finer places each sampled place of ``level`` stands for."""
    return (_mixed(places + level * 65537, 3266489917) >> np.uint32(31)).astype(np.int64)


def fingerprint(text: str | None) -> str:
    """Fingerprint of a text: two hexadecimal digits for its level, one for each sampled place.

    A level stands for twice as many steps per place as the one below.  NULL and
    empty texts have level 0 and no places.
    """
    if not text:
        return "00"
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    steps = walk(codes)
    level = max(0, int(steps[-1] - 1).bit_length() - SAMPLES.bit_length() + 1)
    places = np.arange(int(steps[-1]) >> level or 1)
    for k in range(level, 0, -1):
        places = 2 * places + _chosen_half(k, places)
    read = codes[np.searchsorted(steps, places, side="right") - 1]
    return f"{level:02x}" + _DIGITS[_mixed(read, 2654435761) >> np.uint32(28)].tobytes().decode()


def _places(print_: str, level: int) -> np.ndarray:
    """Sampled digits of a fingerprint, thinned out to a level that is not below its own."""
    digits = np.frombuffer(print_[2:].encode(), np.uint8)
    for k in range(int(print_[:2], 16) + 1, level + 1):
        places = np.arange(len(digits) // 2)
        digits = digits[2 * places + _chosen_half(k, places)]
    return digits


def likeness(a: str, b: str) -> float:
    """Share of sampled places, from 0 to 1, on which two fingerprints agree.

    Places that only the longer text has count as different.  Unrelated texts
    agree on about an eighth of them.
    """
    level = max(int(a[:2], 16), int(b[:2], 16))
    x, y = _places(a, level), _places(b, level)
    longest, both = max(len(x), len(y)), min(len(x), len(y))
    return float((x[:both] == y[:both]).sum() / longest) if longest else float(a == b)


def fingerprints(text: Column) -> Column:
    """Column of :func:`fingerprint`."""
    return F.pandas_udf(lambda texts: pd.Series([fingerprint(t) for t in texts], dtype=object), StringType())(text)


def likenesses(a: Column, b: Column) -> Column:
    """Column of :func:`likeness`; both must be fingerprints."""
    return F.pandas_udf(
        lambda x, y: pd.Series([likeness(p, q) for p, q in zip(x, y)], dtype="float64"), DoubleType())(a, b)


class Banding(NamedTuple):
    """How fingerprints are banded: number of bands, and sampled places in each."""

    count: int
    width: int


def banding(least: float) -> Banding:
    """The widest bands with which texts of the ``least`` likeness meet with a chance of :data:`RECALL`."""
    if not 0 < least <= 1:
        raise ValueError("least must be above 0 and at most 1")
    for width in range(BAND, 0, -1):
        count = math.ceil(math.log(1 - RECALL) / math.log1p(-min(least, 0.99) ** width))
        if count <= BANDS:
            break
    return Banding(count, width)


@lru_cache(maxsize=4)
def _banded_places(count: int, width: int) -> np.ndarray:
    """Places of each band, by the number of places that a fingerprint has, less one.

    Each is the first of those places in a random order of its own.  So two
    fingerprints have the same place there as often as both have it, and agree
    on place and digit with a chance that equals their likeness.
    """
    order = np.random.default_rng(SEED).random((count * width, SAMPLES))
    first = np.where(order == np.minimum.accumulate(order, axis=1), np.arange(SAMPLES), 0)
    return np.maximum.accumulate(first, axis=1).T.reshape(SAMPLES, count, width)


def bands(print_: str, cut: Banding, levels: int = 1) -> list[int]:
    """Keys on which similar fingerprints meet: hashed bands, at the own level and as many further ones."""
    own = int(print_[:2], 16)
    found: list[int] = []
    for level in range(own, own + levels + 1):
        digits = _places(print_, level)
        if not len(digits):
            break
        places = _banded_places(*cut)[len(digits) - 1]
        keys = np.arange(cut.count, dtype=np.uint64) + np.uint64(level * cut.count)
        for column in (places * 256 + digits[places]).astype(np.uint64).T:
            keys = keys * np.uint64(6364136223846793005) + column
        found += keys.view(np.int64).tolist()
    return found or [0]


def find_similar(queries: DataFrame, docs: DataFrame, least: float = 0.6, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Documents like each of the query documents: ``(query_id, doc_id, likeness)``.

    Distinct fingerprints are compared once, however many documents share them,
    and only where they agree on a band.  There are as many bands as it takes for
    texts of the ``least`` likeness to share one with a chance of 99 %, wherever
    their differences lie; the lower it is, the shorter the bands and the more
    candidates there are.  A document is similar to itself.  Rows with NULL ids
    or texts take part like others; repeated rows give repeated results.
    """
    cut = banding(least)
    levels = max(1, math.ceil(-math.log2(least)))  # a level apart is half as long
    banded = F.pandas_udf(lambda prints: pd.Series([bands(p, cut, levels) for p in prints]), ArrayType(LongType()))

    def printed(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.col(f"`{doc_id}`").alias(name), fingerprints(F.col(f"`{text}`")).alias(f"{name}_print"))

    asked, stored = printed(queries, "query_id"), printed(docs, "doc_id")
    ours, theirs = asked.select("query_id_print").distinct(), stored.select("doc_id_print").distinct()
    candidates = (
        ours.withColumn("band", F.explode(banded("query_id_print")))
        .join(theirs.withColumn("band", F.explode(banded("doc_id_print"))), "band")
        .select("query_id_print", "doc_id_print").distinct()
    )
    verified = candidates.withColumn("likeness", likenesses(F.col("query_id_print"), F.col("doc_id_print"))).where(
        F.col("likeness") >= least)
    return verified.join(asked, "query_id_print").join(stored, "doc_id_print").select("query_id", "doc_id", "likeness")
