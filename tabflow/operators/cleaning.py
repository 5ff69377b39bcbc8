"""Projection, renaming and row-cleaning operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from tabflow.functions import col, complete_row


def project(df: DataFrame, cols: Sequence[str], label: str | None = None) -> DataFrame:
    """Keep ``cols`` in order; with ``label``, put that column first as ``label``."""
    out: list[Column] = []
    if label is not None:
        out.append(col(label).alias("label"))
    out.extend(col(c) for c in cols if c != label)
    return df.select(*out)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place; unknown names are an error."""
    missing = [k for k in mapping if k not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def safe_name(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Identifier-safe spelling of a column name.

    ``class`` becomes ``answer`` (it is a keyword in many tools) unless
    ``overrides`` says otherwise; every hyphen and other non-word character
    becomes an underscore.
    """
    table = {"class": "answer"}
    if overrides:
        table.update(overrides)
    if name in table:
        return table[name]
    return re.sub(r"\W", "_", name)


def normalize_names(df: DataFrame, overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Make every column name identifier-safe, keeping the column order.

    Fails, naming the columns, if two columns would get the same name.
    """
    new = [safe_name(c, overrides) for c in df.columns]
    seen: dict[str, str] = {}
    for old, nn in zip(df.columns, new):
        if nn in seen:
            raise ValueError(
                f"columns {seen[nn]!r} and {old!r} would both be named {nn!r}"
            )
        seen[nn] = old
    return df.toDF(*new)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove the named columns."""
    return df.drop(*list(cols))


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL, or a NaN in a floating column, among ``cols``.

    ``cols`` defaults to all columns.  Empty strings and placeholder codes
    such as ``'?'`` are values and are kept.  The predicate is a plain filter,
    so its ``IS NOT NULL`` terms are pushed into the Parquet scan.
    """
    return df.filter(complete_row(df, cols))


def preview(df: DataFrame, n: int = 20, key: Sequence[str] | str | None = None) -> DataFrame:
    """First ``n`` rows; ordered by ``key`` when given so the result repeats.

    With a key Spark plans a per-partition top-n followed by a merge
    (``TakeOrderedAndProject``), so no full sort or shuffle of the table.
    """
    if key is None:
        return df.limit(n)
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*[col(k).asc_nulls_last() for k in keys]).limit(n)
