"""Building blocks of the reference SQL that states some jobs' results in DuckDB."""

from __future__ import annotations


def pct_sql(n: str, total: str) -> str:
    """``ROUND(100 * n / total, 2)`` half up, in exact integer arithmetic; NULL on zero."""
    return (f"CASE WHEN {total} > 0 THEN CAST((20000 * {n} + {total}) // (2 * {total}) "
            f"AS DOUBLE) / 100 END")


def corr_sql(a: str, b: str) -> str:
    """Pearson correlation skipping NULL or NaN pairs; NULL when undefined."""
    x = f"CASE WHEN NOT isnan({a}) THEN {a} END"
    y = f"CASE WHEN NOT isnan({b}) THEN {b} END"
    return (f"CASE WHEN regr_sxx({x}, {y}) * regr_syy({x}, {y}) > 0 THEN "
            f"regr_sxy({x}, {y}) / sqrt(regr_sxx({x}, {y}) * regr_syy({x}, {y})) END")
