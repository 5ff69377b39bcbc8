"""Column expressions shared by the operators.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation and are safe with
ANSI mode on.
"""

from tabflow.functions.columns import (
    col,
    complete_row,
    is_missing,
    percent,
    safe_corr,
    key_hash,
)

__all__ = [
    "col",
    "complete_row",
    "is_missing",
    "percent",
    "safe_corr",
    "key_hash",
]
