"""Quality rules whose thresholds limit how many good documents they reject.

A rule rejects documents in which some share (repeated words, symbols, ...) is
above a cutoff.  Which cutoffs are safe is learned from labelled documents.  All
rules start switched off and are tightened one after the other, each from lenient
to strict.  At each step the good documents that the rules reject together are
counted, and an exact binomial test decides whether their true share is below the
limit.  As the order is fixed and a failure ends it, the steps share one error
level instead of dividing it, so a few hundred labels suffice.  After a failure
the rule that was to be tightened keeps its last cutoff, or stays off, and the
others go on in a new sequence with a smaller error level of its own.  With high
probability the chosen cutoffs keep the limit in all strata at once.

Everything is built from DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.session import materialize
from tabflow.sources import read_table

WINDOW = 8  # words of a repeated passage
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Rules and the cutoffs tried for them; a document is rejected if its value is above the cutoff.
#: They are tightened in this order; repetition comes last, as good texts have some too.
CUTOFFS: dict[str, tuple[float, ...]] = {
    "symbol_share": (0.01, 0.02, 0.05, 0.1, 0.2, 0.3),
    "word_length": (8.0, 10.0, 12.0, 15.0, 20.0),
    "capital_share": (0.1, 0.2, 0.3, 0.5, 0.7),
    "dup_line_share": (0.1, 0.2, 0.3, 0.5),
    "repeat_share": (0.05, 0.1, 0.15, 0.2, 0.25),
}
FALSE_REJECTION = 0.02  # of a stratum's good documents, all rules together
ERROR = 0.05  # chance that any limit is broken

SPACES = " \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def with_measures(docs: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
    """Add the counts of :data:`MEASURES`, named with ``prefix``, for whole texts; NULL counts as empty.

    ``n_repeat_words`` counts the words that lie in any window of eight words
    found twice or more in the text.  Window hashes are sorted within the row,
    so long texts take little more than linear time and nothing is shuffled.
    The helper columns are computed step by step, because Spark would otherwise
    repeat an expression wherever it is used.
    """
    p = prefix
    keep = [F.col(f"`{c}`") for c in docs.columns]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    staged = docs.select(
        *keep,
        F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(
            F.array().cast("array<string>")).alias("_words"),
        lines.alias("_lines"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).alias("_symbols"),
        F.length(F.regexp_replace(body, r"\P{Lu}+", "")).alias("_capitals"),
    ).select(
        *keep,
        F.size("_words").alias("_n"),
        F.length(F.array_join("_words", "")).alias("_chars"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
        F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("_dup_lines"),
        "_symbols", "_capitals",
    )
    counts = [F.col(c) for c in ("_n", "_chars", "_symbols", "_capitals", "_n_lines", "_dup_lines")]
    window = F.transform(
        F.sequence(F.lit(0), F.col("_n") - WINDOW),
        lambda i: F.xxhash64(*[F.get(F.col("_hashes"), i + k) for k in range(WINDOW)]))
    none = F.array().cast("array<bigint>")
    windowed = staged.select(
        *keep, *counts, F.when(F.col("_n") > WINDOW, window).otherwise(none).alias("_windows"))
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size("_windows") > F.size(F.array_distinct("_windows"))
    placed_rows = windowed.select(*keep, *counts, F.when(some, placed).alias("_placed"))

    def met_again(x: Column, k: Column) -> Column:
        return (F.get(F.col("_placed"), k - 1)["h"].eqNullSafe(x["h"])
                | F.get(F.col("_placed"), k + 1)["h"].eqNullSafe(x["h"]))

    starts = F.array_sort(F.transform(F.filter("_placed", met_again), lambda x: x["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda a, i: F.struct(i.alias("last"), (a["words"] + F.least(F.lit(WINDOW), i - a["last"])).alias("words")),
        lambda a: a["words"])
    # Tied to the partition number, which Spark takes for random: otherwise it would copy all these
    # expressions into every filter on the measures and push them below the steps above.
    n_words = F.when(F.spark_partition_id() >= 0, F.col("_n"))
    values = (n_words, "_chars", "_symbols", "_dup_lines", F.coalesce(covered, F.lit(0)), "_n_lines", "_capitals")
    return placed_rows.select(*keep, *[
        (F.col(v) if isinstance(v, str) else v).cast("bigint").alias(p + name)
        for name, v in zip(MEASURES, values)])


def rule_values(prefix: str = "") -> dict[str, Column]:
    """Value of each rule, from the measures; 0 where a text has no word."""
    m = {name: F.col(prefix + name) for name in MEASURES}

    def share(a: str, b: str) -> Column:
        return F.coalesce(F.try_divide(m[a], m[b]), F.lit(0.0))

    return {
        "repeat_share": share("n_repeat_words", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "capital_share": share("n_capitals", "word_chars"),
        "word_length": share("word_chars", "n_words"),
    }


def fails_base(prefix: str = "") -> Column:
    """Whether a text has too few words or too many repeated ones."""
    words, repeated = F.col(f"{prefix}n_words"), F.col(f"{prefix}n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def _log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series from n + 10 down."""
    x = n + 11.0
    series = 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x)
    above = sum((F.log(n + float(k)) for k in range(2, 11)), F.log(n + 1.0))
    return (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + series - above


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Chance of at most ``k`` hits in ``n`` draws of probability ``p``, for ``k`` below the mean.

    From the mean on, where the chance is about a half or more, the result is 1.
    The largest term comes from logarithms, the others from their ratios.
    """
    last = (_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
            + k * math.log(p) + (n - k) * math.log1p(-p))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(a: Column, i: Column) -> Column:  # i: k, k - 1, ..., 1
        term = a["term"] * i * (1 - p) / ((n - i + 1) * p)
        return F.struct(term.alias("term"), (a["total"] + term).alias("total"))

    down = F.when(k > 0, F.sequence(k, F.lit(1).cast("bigint"))).otherwise(F.array().cast("array<bigint>"))
    total = F.aggregate(down, start, add, lambda a: a["total"])
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.exp(last) * total)


def safe_cutoffs(good: DataFrame, stratum: str, cutoffs: Mapping[str, Sequence[float]] = CUTOFFS,
                 false_rejection: float = FALSE_REJECTION, error: float = ERROR, prefix: str = "") -> DataFrame:
    """One row for each stratum with the strictest safe cutoff of every rule, NULL where none is safe.

    ``good`` holds the measures of labelled good documents.  They are counted by
    how many cutoffs of each rule they are above, which leaves few rows.  The
    limit holds for all rules together.  A sequence of tests that follows on
    ``k`` failures has a share of ``1 / (2 (2 m) ** k)`` of the stratum's error
    level, ``m`` being the number of cutoffs: fewer than ``m ** k`` such sequences
    are possible, so all of them add up to less than the whole.
    """
    values = rule_values(prefix)
    tried = {rule: sorted(c) for rule, c in cutoffs.items()}
    # Each step lowers one rule's place in its list of cutoffs; the place behind the list is off.
    steps = [(k, place) for k, c in enumerate(tried.values()) for place in reversed(range(len(c)))]
    values_above = F.array(*[sum((F.when(values[rule] > c, 1).otherwise(0) for c in listed), F.lit(0))
                      for rule, listed in tried.items()])
    counted = (
        good.select(F.col(stratum).alias("stratum"), values_above.alias("above"))
        .groupBy("stratum", "above").agg(F.count(F.lit(1)).alias("docs"))
        .groupBy("stratum").agg(F.sum("docs").alias("n"), F.collect_list(F.struct("above", "docs")).alias("counts"))
    )
    strata = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))  # over one row per stratum
    counted = counted.withColumn("strata", strata)

    def tighten(state: Column, step: Column) -> Column:
        def place(k: Column) -> Column:
            return F.when(k == step["rule"], step["place"]).otherwise(F.get(state["places"], k))

        rejected = F.aggregate(
            "counts", F.lit(0).cast("bigint"),
            lambda total, c: total + F.when(
                F.exists(F.transform(c["above"], lambda n, k: n > place(k)), lambda x: x), c["docs"]).otherwise(0))
        share = 0.5 / F.pow(F.lit(2.0 * len(steps)), F.size(state["ended"]))
        # The array of one element has the count computed once, however often the test uses it.
        safe = F.exists(F.array(rejected), lambda k: binomial_cdf(k, F.col("n"), false_rejection)
                        <= error * share / F.col("strata"))
        tightened = F.struct(
            F.transform(state["places"], lambda _, k: place(k)).alias("places"), state["ended"].alias("ended"))
        failed = F.struct(
            state["places"].alias("places"), F.concat(state["ended"], F.array(step["rule"])).alias("ended"))
        return F.when(F.array_contains(state["ended"], step["rule"]), state).when(safe, tightened).otherwise(failed)

    off = F.struct(F.array(*[F.lit(len(c)) for c in tried.values()]).alias("places"),
                   F.array().cast("array<int>").alias("ended"))
    order = F.array(*[F.struct(F.lit(k).alias("rule"), F.lit(place).alias("place")) for k, place in steps])
    found = counted.select("stratum", F.aggregate(order, off, tighten)["places"].alias("places"))
    return found.select("stratum", *[
        F.get(F.array(*[F.lit(float(c)) for c in listed]), F.get("places", F.lit(k))).alias(f"max_{rule}")
        for k, (rule, listed) in enumerate(tried.items())])


def _labelled_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    good = labels.where(F.col("quality") == 1).select(F.col("doc_id").alias("_good_id")).distinct()
    return docs.join(good, F.col("doc_id") == F.col("_good_id"), "left_semi")


def _passes(measured: DataFrame, cutoffs: DataFrame, stratum: str, prefix: str = "") -> DataFrame:
    """Add ``{prefix}kept``: neither the base rules nor a cutoff of the stratum reject the document."""
    values = rule_values(prefix)
    names = {c: f"{prefix}_{c}" for c in cutoffs.columns}
    above = F.lit(False)
    for rule, value in values.items():
        above = above | F.coalesce(value > F.col(names[f"max_{rule}"]), F.lit(False))
    joined = measured.join(cutoffs.withColumnsRenamed(names),
                           F.col(stratum).eqNullSafe(F.col(names["stratum"])), "left")
    return joined.withColumn(f"{prefix}kept", ~fails_base(prefix) & ~above).drop(*names.values())


def keep_good(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
              stratum: str = "lang") -> DataFrame:
    """Keep the documents that pass the base rules and the safe cutoffs of their stratum.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  Columns are unchanged;
    each row is judged by itself, so repeated rows fare alike.  A NULL stratum is
    one of its own.  Labelled texts are measured twice, the others once.
    """
    prefix = "_q_"
    columns = [F.col(f"`{c}`") for c in docs.columns]
    small = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"),
                        F.col(f"`{stratum}`").alias("stratum"))
    good = with_measures(_labelled_good(small, labels), prefix=prefix).drop("text").where(~fails_base(prefix))
    cutoffs = materialize(safe_cutoffs(good, "stratum", prefix=prefix))
    judged = _passes(with_measures(docs, text, prefix), F.broadcast(cutoffs), f"`{stratum}`", prefix)
    return judged.where(F.col(f"{prefix}kept")).select(*columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document, with languages as strata.

    Returns ``(doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept)``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    measured = materialize(with_measures(docs).drop("text"))
    good = _labelled_good(measured.where(~fails_base()), read_table(spark, data_dir, "labels"))
    cutoffs = safe_cutoffs(good, "lang")
    return _passes(measured, cutoffs, "lang").select(
        "doc_id", *MEASURES[:5], fails_base().alias("base_failed"), "kept")
