"""Expression helpers: quoting, missing values, shares, correlation, split buckets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rounding error of a correlation.
ROUNDING = 1e-12


def col(name: str) -> Column:
    """Reference a column by its exact name.

    Names in the source files carry spaces, ``&``, hyphens, dots and SQL
    keywords (``default``, ``class``); back-quoting keeps all of them literal.
    """
    return F.col("`" + name.replace("`", "``") + "`")


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the value is NULL, or NaN in a floating column.

    Empty strings, zeros and placeholder codes are values, not missing.
    """
    c = col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def complete_row(df: DataFrame, names: Iterable[str] | None = None) -> Column:
    """True when none of ``names`` (all columns by default) is missing."""
    names = list(df.columns if names is None else names)
    if not names:
        return F.lit(True)
    cond = ~is_missing(df, names[0])
    for name in names[1:]:
        cond = cond & ~is_missing(df, name)
    return cond


def percent(part: Column, total: Column, digits: int = 2) -> Column:
    """``ROUND(100 * part / total, digits)``, rounding half away from zero.

    A zero or NULL total gives NULL instead of a division error.
    """
    return F.round(F.try_divide(F.lit(100) * part, total), digits)


def safe_corr(a: Column, b: Column) -> Column:
    """Pearson correlation that never raises.

    Rows where either side is NULL are skipped (the ``regr_*`` aggregates do
    that pairwise).  NaN is treated like NULL.  Fewer than two rows or a
    constant side gives NULL rather than NaN or a division error.  A result
    within rounding error of 1 or -1 is returned as exactly that, so a column
    correlates with itself at 1.0 and no result lies outside [-1, 1].
    """
    a = F.when(~F.isnan(a), a)
    b = F.when(~F.isnan(b), b)
    r = F.try_divide(
        F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b))
    )
    return F.when(F.abs(r) > 1 - ROUNDING, F.signum(r)).otherwise(r)


def key_hash(key: Sequence[Column | str], seed: int) -> Column:
    """Hash of a row key: a signed 64-bit number, spread evenly over its range.

    It depends on nothing but the key values and the seed.
    """
    cols = [col(k) if isinstance(k, str) else k for k in key]
    return F.xxhash64(F.lit(int(seed)), *cols)
