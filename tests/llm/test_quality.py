"""Quality measures against brute force, the binomial bound, and safe cutoffs."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tabflow.llm.quality import binomial_cdf, fails_base, keep_good, safe_cutoffs, with_measures


def plain_measures(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated))


def texts():
    rng = random.Random(1)
    found = [None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 30,
             "É𝒳 |<>& é\n \n\x0b\nline\r\nline\r\nline", "\x85 \xa0 a"]
    for _ in range(60):
        found.append("".join(rng.choice(["aa", "b", "#", "Ç", "𝒳"]) + rng.choice([" ", "  ", "\n", "\t"])
                             for _ in range(rng.randint(0, 120))))
    return found + ["many words of a very long text " * 20_000 + "end"]


def test_measures_match_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    rows = {r.doc_id: r for r in with_measures(docs).collect()}
    for i, text in enumerate(texts()):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(text), text


@pytest.mark.parametrize("p", [0.004, 0.3])
def test_binomial_bound_is_exact(spark, p):
    pairs = [(k, n) for n in (1, 30, 2000) for k in (0, 1, 3, 7) if k < n * p]
    rows = spark.createDataFrame(pairs, "k long, n long").select(
        "k", "n", binomial_cdf(F.col("k"), F.col("n"), p).alias("c")).collect()
    for r in rows:
        exact = math.fsum(math.comb(r.n, i) * p ** i * (1 - p) ** (r.n - i) for i in range(r.k + 1))
        assert r.c == pytest.approx(exact, rel=1e-8)


def good_text(rng):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(30))


def test_cutoffs_limit_false_rejections(spark):
    rng = random.Random(2)
    rows = [(i, good_text(rng) + (" ###" if i % 10 == 0 else ""), "en") for i in range(4000)]
    rows += [(5000 + i, good_text(rng), None) for i in range(20)]
    good = with_measures(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    cut = {r.stratum: r for r in safe_cutoffs(good, "lang").collect()}
    assert cut["en"].max_symbol_share == 0.02  # a tenth of the good ones lie between 0.01 and 0.02
    assert cut["en"].max_capital_share == 0.1
    assert cut[None].max_symbol_share is None  # too few labels to be sure


def test_a_few_hundred_labels_switch_the_rules_on(spark):
    rng = random.Random(4)
    rows = [(i, good_text(rng), lang) for i, lang in enumerate(["de", "es", "fr"] * 350)]
    good = with_measures(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for r in safe_cutoffs(good, "lang").collect():
        assert (r.max_repeat_share, r.max_symbol_share, r.max_dup_line_share, r.max_capital_share,
                r.max_word_length) == (0.05, 0.01, 0.1, 0.1, 8.0)


def test_filter_keeps_clean_documents_whole(spark):
    rng = random.Random(3)
    rows = [(i, good_text(rng), "en", "clash") for i in range(4000)]
    rows += [(9000, "short", "en", ""), (9001, None, "en", ""), (9002, good_text(rng) + " #|#|" * 30, "en", ""),
             (9003, good_text(rng).upper(), "en", ""), (9004, good_text(rng), None, None),
             (9004, good_text(rng), None, None), (None, good_text(rng), "new", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, stratum string")
    labels = spark.createDataFrame([(i, 1) for i in range(4000)] + [(0, 1), (None, 1), (9002, 0)],
                                   "doc_id long, quality int")
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == 4003 and not {9000, 9001, 9002, 9003} & set(ids) and ids.count(9004) == 2
    assert keep_good(docs.limit(0), labels).count() == 0
    assert keep_good(docs, labels.limit(0)).count() == 4004  # only the base rules are left


def test_base_rules(spark):
    docs = spark.createDataFrame([(1, "w " * 19), (2, " ".join(map(str, range(20))))], "doc_id long, text string")
    assert [r[0] for r in with_measures(docs).select(fails_base()).collect()] == [True, False]
