"""Missing-value profile of the nine raw domain tables in one report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators.profiling import missing_profile
from tabflow.sources import read_table

# The raw tables the jobs of this library read.
DOMAIN_TABLES = [
    "tweets", "mushrooms", "passengers", "flowers", "bank_calls", "cars", "housing",
    "gym_competitors", "startups",
]


def _profile_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, column_name, n_rows, n_missing FROM (
  UNPIVOT (SELECT COUNT(*) AS __n_rows,
                  COUNT_IF(COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) IN ('DOUBLE', 'FLOAT')
                           AND isnan(TRY_CAST(COLUMNS(*) AS DOUBLE))))
           FROM {table})
  ON COLUMNS(* EXCLUDE (__n_rows)) INTO NAME column_name VALUE n_missing
) t, (SELECT COUNT(*) AS n_rows FROM {table}) r"""


# Reference SQL: missing values per column of every domain table.
DOMAIN_COMPLETENESS_SQL = " UNION ALL ".join(_profile_sql(t) for t in DOMAIN_TABLES)


def domain_completeness(spark: SparkSession, data_dir: str, tables=DOMAIN_TABLES) -> DataFrame:
    """``(table_name, column_name, n_rows, n_missing)`` for every column of every table.

    One aggregate scan per table; the per-table results are a handful of
    rows each and are concatenated with ``unionByName``.
    """
    parts = [missing_profile(read_table(spark, data_dir, t), t) for t in tables]
    return reduce(DataFrame.unionByName, parts)
