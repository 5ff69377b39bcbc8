"""Counts, class shares, summary statistics, correlations and completeness.

Each report is a single aggregate over the input (one scan), built from
built-in aggregate functions so Spark combines partial results on the map
side before any shuffle.  Wide results are produced by ``inline`` over an
array of structs built from the one aggregate row, never by collecting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions import col, complete_row, is_missing, percent, safe_corr
from tabflow.functions.columns import ROUNDING

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, _NUMERIC)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df``, in order, minus ``exclude``."""
    return [f.name for f in df.schema.fields
            if is_numeric(f.dataType) and f.name not in exclude]


def row_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(n_rows, n_complete)``: all rows, and rows with nothing missing.

    Missing means NULL, or NaN in a floating column, among ``cols`` (default
    all columns).  One scan.
    """
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(complete_row(df, cols)).alias("n_complete"),
    )


def value_counts(df: DataFrame, *cols: str) -> DataFrame:
    """``(*cols, n)``: rows per distinct key; NULL is a key of its own."""
    return df.groupBy(*[col(c) for c in cols]).agg(F.count(F.lit(1)).alias("n"))


def class_share_columns(target: Column, classes: Mapping[str, object]) -> dict[str, Column]:
    """Aggregate expressions for class counts and shares of ``target``.

    Returns ``total`` (non-NULL values of ``target``), and per class name
    ``n_<name>`` (values equal to the class value, compared exactly) and
    ``pct_<name>`` = ``ROUND(100 * n / total, 2)``, NULL when total is 0.
    Counts are SQL sums, so over no rows they are NULL while ``total`` is 0.
    """
    total = F.count(target)
    out = {"total": total.alias("total")}
    for name, value in classes.items():
        n = F.sum(F.when(target == F.lit(value), 1).otherwise(0))
        out[f"n_{name}"] = n.alias(f"n_{name}")
        out[f"pct_{name}"] = percent(n, total).alias(f"pct_{name}")
    return out


def class_counts(
    df: DataFrame,
    column: str,
    classes: Mapping[str, object],
    by: Sequence[str] = (),
) -> DataFrame:
    """``(*by, n_<name>..., total)``: count of each listed class and of non-NULL values.

    One pass; values compare exactly, so spelling variants count only in
    the total.
    """
    aggs = class_share_columns(col(column), classes)
    ordered = [aggs[f"n_{name}"] for name in classes] + [aggs["total"]]
    if by:
        return df.groupBy(*[col(b) for b in by]).agg(*ordered)
    return df.agg(*ordered)


def class_shares(
    df: DataFrame,
    column: str,
    classes: Mapping[str, object],
    by: Sequence[str] = (),
) -> DataFrame:
    """Share and count of each listed class among the non-NULL values.

    Columns: ``*by``, then ``pct_<name>, n_<name>`` per class, then
    ``total``.  NULLs are outside the total; values that are not listed are
    inside it.  Works unchanged on a streaming DataFrame (its state is one
    row per group).
    """
    aggs = class_share_columns(col(column), classes)
    ordered = []
    for name in classes:
        ordered += [aggs[f"pct_{name}"], aggs[f"n_{name}"]]
    ordered.append(aggs["total"])
    if by:
        return df.groupBy(*[col(b) for b in by]).agg(*ordered)
    return df.agg(*ordered)


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Typed profile: ``(column, count, mean, stddev, min, max)`` per column.

    ``count`` counts non-NULL values; ``mean`` and the sample ``stddev`` are
    NULL for non-numeric columns (stddev also with fewer than two values);
    ``min`` and ``max`` are cast to text (strings compare by code point).
    One aggregate pass.
    """
    names = list(df.columns if cols is None else cols)
    aggs: list[Column] = []
    for i, name in enumerate(names):
        c = col(name)
        numeric = is_numeric(df.schema[name].dataType)
        aggs += [
            F.count(c).alias(f"c{i}"),
            (F.avg(c) if numeric else F.lit(None).cast("double")).alias(f"m{i}"),
            (F.stddev_samp(c) if numeric else F.lit(None).cast("double")).alias(f"s{i}"),
            F.min(c).cast("string").alias(f"lo{i}"),
            F.max(c).cast("string").alias(f"hi{i}"),
        ]
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("column"),
            F.col(f"c{i}").alias("count"),
            F.col(f"m{i}").cast("double").alias("mean"),
            F.col(f"s{i}").cast("double").alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, name in enumerate(names)
    ])
    return df.agg(*aggs).select(F.inline(rows))


def _corr_input(df: DataFrame, name: str, nulls: str) -> Column:
    c = col(name).cast("double")
    if nulls == "zero":
        return F.coalesce(F.when(~F.isnan(c), c), F.lit(0.0))
    if nulls != "skip":
        raise ValueError("nulls must be 'skip' or 'zero'")
    return c


def corr(df: DataFrame, a: str, b: str, nulls: str = "skip") -> DataFrame:
    """``(r)``: Pearson correlation of two columns.

    ``nulls='skip'`` uses the rows where both are neither NULL nor NaN;
    ``nulls='zero'`` reads missing values as 0.  Fewer than two rows or a
    constant side gives NULL, never an error.
    """
    return df.agg(safe_corr(_corr_input(df, a, nulls), _corr_input(df, b, nulls)).alias("r"))


def corr_with(df: DataFrame, target: str, cols: Sequence[str] | None = None,
              nulls: str = "skip") -> DataFrame:
    """``(column, r)``: correlation of each column with ``target``, itself included.

    All pairs are computed in one aggregate pass.
    """
    names = list(numeric_columns(df) if cols is None else cols)
    t = _corr_input(df, target, nulls)
    aggs = [safe_corr(_corr_input(df, n, nulls), t).alias(f"r{i}") for i, n in enumerate(names)]
    rows = F.array(*[
        F.struct(F.lit(n).alias("column"), F.col(f"r{i}").alias("r"))
        for i, n in enumerate(names)
    ])
    return df.agg(*aggs).select(F.inline(rows))


def corr_matrix(df: DataFrame, cols: Sequence[str], nulls: str = "skip") -> DataFrame:
    """``(a, b, r)`` for every ordered pair of ``cols``, diagonal included.

    Each row is expanded into one ``(i, j, x, y)`` row per unordered pair
    (for hundreds of columns use :func:`wide_corr_matrix`)
    and the pairs are aggregated as groups, so the plan holds three
    co-moment buffers per group instead of three per pair in one huge
    aggregate; partial aggregation keeps the shuffle at one row per pair
    per partition.  Each pair skips its own missing rows, and the upper
    triangle is mirrored so ``r(a, b) = r(b, a)`` exactly.
    """
    names = list(cols)
    inputs = [_corr_input(df, n, nulls) for n in names]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                 inputs[i].alias("x"), inputs[j].alias("y"))
        for i, j in pairs
    ])))
    upper = stacked.groupBy("i", "j").agg(safe_corr(F.col("x"), F.col("y")).alias("r"))
    label = F.array(*[F.lit(n) for n in names])
    fwd = F.struct(F.col("i").alias("p"), F.col("j").alias("q"), F.col("r"))
    rev = F.struct(F.col("j").alias("p"), F.col("i").alias("q"), F.col("r"))
    mirrored = F.when(F.col("i") == F.col("j"), F.array(fwd)).otherwise(F.array(fwd, rev))
    both = upper.select(F.explode(mirrored).alias("c")).select("c.*")
    return both.select(
        F.element_at(label, F.col("p") + 1).alias("a"),
        F.element_at(label, F.col("q") + 1).alias("b"),
        "r",
    )


def wide_corr_matrix(df: DataFrame, cols: Sequence[str], nulls: str = "skip") -> DataFrame:
    """The result of :func:`corr_matrix` for hundreds of columns, computed at once.

    Every partition sums the products of each row's values, their squares and the
    marks of those that are there, in one matrix, so rows are neither multiplied nor
    moved.  Of that matrix, nine times the size of the result, the Spark driver makes
    the correlations: each pair skips its own missing rows.  Values are centred by a
    pass before, which keeps the sums exact enough; a column that varies
    by less than a millionth of its distance from its mean over a pair's rows counts
    as constant there.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer
    from pyspark.mllib.linalg.distributed import RowMatrix
    from pyspark.mllib.util import MLUtils

    names = list(cols)
    schema = "a string, b string, r double"
    if df.isEmpty():
        return df.sparkSession.createDataFrame([(a, b, None) for a in names for b in names], schema)
    inputs = [_corr_input(df, n, nulls) for n in names]
    inputs = [F.when(~F.isnan(x), x) for x in inputs]
    there = [x.isNotNull().cast("double") for x in inputs]
    filled = array_to_vector(F.array(*[F.coalesce(x, F.lit(0.0)) for x in inputs], *there))
    mean = df.agg(Summarizer.mean(filled)).first()[0]
    centres = np.array(mean[:len(names)]) / np.maximum(mean[len(names):], 1e-300)
    slots = []
    for x, m, centre in zip(inputs, there, centres.tolist()):
        z = F.coalesce(x - F.lit(centre), F.lit(0.0))
        slots += [z, z * z, m]
    d = len(names)
    vectors = MLUtils.convertVectorColumnsFromML(df.select(array_to_vector(F.array(*slots)).alias("v")), "v")
    sums = RowMatrix(vectors, numCols=3 * d).computeGramianMatrix().toArray().reshape(d, 3, d, 3)
    n, xy = sums[:, 2, :, 2], sums[:, 0, :, 0]
    x, xx = sums[:, 0, :, 2], sums[:, 1, :, 2]  # over the rows where the column's partner is there too
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = xx - x * x / n
        spread[spread <= 1e-12 * xx] = np.nan
        r = (xy - x * x.T / n) / np.sqrt(spread * spread.T)
    r = np.where(np.abs(r) > 1 - ROUNDING, np.sign(r), r)
    rows = [(a, b, None if np.isnan(v) else float(v)) for a, row in zip(names, r) for b, v in zip(names, row)]
    return df.sparkSession.createDataFrame(rows, schema)


def missing_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """``(table_name, column_name, n_rows, n_missing)`` for every column.

    Missing is NULL, or NaN in a floating column; empty strings, zeros and
    placeholder codes are values.  One aggregate pass over the table.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(is_missing(df, n)).alias(f"m{i}") for i, n in enumerate(df.columns)]
    rows = F.array(*[
        F.struct(
            F.lit(table_name).cast("string").alias("table_name"),
            F.lit(n).alias("column_name"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"m{i}").alias("n_missing"),
        )
        for i, n in enumerate(df.columns)
    ])
    return df.agg(*aggs).select(F.inline(rows))


def profile_table(df: DataFrame, target: str | None = None) -> dict[str, DataFrame]:
    """The standard first look at a table, as three small reports.

    ``counts``: rows and complete rows; ``describe``: the typed profile of
    every column; ``correlations`` (when ``target`` is given): Pearson
    correlation of every numeric column with the target.  Each report is a
    single aggregate scan and stays a lazy DataFrame.
    """
    reports = {"counts": row_counts(df), "describe": describe(df)}
    if target is not None:
        reports["correlations"] = corr_with(df, target, numeric_columns(df))
    return reports
