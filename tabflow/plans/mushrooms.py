"""Mushroom specimen jobs: class shares, category numbering, staging and a classifier.

The specimen table has a ``class`` column (``'p'`` poisonous, ``'e'``
edible; dirty spellings such as ``'P'`` or ``'E '`` are kept as they are)
and 22 one-letter categorical attributes.  It has no identifier and exact
copies of a row are legitimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabflow.functions import col
from tabflow.operators import classification, evaluation
from tabflow.operators.cleaning import normalize_names
from tabflow.operators.features import FeaturePipeline, assign_split, category_ranks
from tabflow.operators.profiling import class_share_columns, class_shares, value_counts
from tabflow.plans.sql_text import pct_sql
from tabflow.session import scratch_path
from tabflow.sources import read_csv, read_parquet, read_table, shard, shard_sizes, write_parquet
from tabflow.streaming import conform, publish, stream_parquet

TABLE = "mushrooms"
CLASS = "class"
# Class codes: poisonous and edible.
CLASSES = {"p": "p", "e": "e"}
# The 22 specimen attributes, in file order.
ATTRIBUTES = [
    "cap_shape", "cap_surface", "cap_color", "bruises", "odor", "gill_attachment",
    "gill_spacing", "gill_size", "gill_color", "stalk_shape", "stalk_root",
    "stalk_surface_above_ring", "stalk_surface_below_ring", "stalk_color_above_ring",
    "stalk_color_below_ring", "veil_type", "veil_color", "ring_number", "ring_type",
    "spore_print_color", "population", "habitat",
]
SEED = 42
# Name of the class column in the staged shards.
SHARD_CLASS = "answer"
# Declared schema of the staged shards: the class, then the attributes.
SHARD_SCHEMA = T.StructType(
    [T.StructField(SHARD_CLASS, T.StringType())]
    + [T.StructField(a, T.StringType()) for a in ATTRIBUTES]
)


# Reference SQL: the share report over the specimen table.
SHARE_REPORT_SQL = f"""
WITH c AS (
  SELECT CAST(SUM(CASE WHEN class = 'p' THEN 1 ELSE 0 END) AS BIGINT) AS n_p,
         CAST(SUM(CASE WHEN class = 'e' THEN 1 ELSE 0 END) AS BIGINT) AS n_e,
         COUNT(class) AS total
  FROM mushrooms)
SELECT {pct_sql('n_p', 'total')} AS pct_p, n_p, {pct_sql('n_e', 'total')} AS pct_e, n_e, total
FROM c
"""

# Reference SQL: specimens per class value.
CLASS_BALANCE_SQL = "SELECT class, COUNT(*) AS n FROM mushrooms GROUP BY class"

# Reference SQL: class shares per value of every attribute.
ATTRIBUTE_CLASS_SHARES_SQL = f"""
WITH long AS (
  {' UNION ALL '.join(f"SELECT '{a}' AS column_name, {a} AS value, class FROM mushrooms"
                      for a in ATTRIBUTES)}),
c AS (
  SELECT column_name, value, COUNT(*) AS n, COUNT(class) AS total,
         CAST(SUM(CASE WHEN class = 'p' THEN 1 ELSE 0 END) AS BIGINT) AS n_p,
         CAST(SUM(CASE WHEN class = 'e' THEN 1 ELSE 0 END) AS BIGINT) AS n_e
  FROM long GROUP BY column_name, value)
SELECT column_name, value, n, total, n_p, n_e,
       {pct_sql('n_p', 'total')} AS pct_p, {pct_sql('n_e', 'total')} AS pct_e
FROM c
"""

# Reference SQL: frequency numbering of every column's values.
CATEGORY_INDEX_SQL = f"""
WITH long AS (
  {' UNION ALL '.join(f"SELECT '{a}' AS column_name, {a} AS value FROM mushrooms"
                      for a in [CLASS, *ATTRIBUTES])}),
c AS (SELECT column_name, value, COUNT(*) AS n FROM long WHERE value IS NOT NULL
      GROUP BY column_name, value)
SELECT column_name, value, n,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INTEGER)
         AS idx
FROM c
"""

# Reference SQL: every specimen with its codes cleaned, and whether its class is known.
CLEAN_LOAD_SQL = (
    "WITH c AS (SELECT " + ", ".join(
        f"nullif(nullif(translate(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), "
        f"'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), '?') AS {c}"
        for c in [CLASS, *ATTRIBUTES])
    + " FROM mushrooms) SELECT *, coalesce(class IN ('p', 'e'), false) AS valid FROM c")

# Reference SQL: the staged shards read back, with safe column names.
STAGE_SHARDS_SQL = ("SELECT class AS answer, " + ", ".join(ATTRIBUTES) + " FROM mushrooms")


def share_report(df: DataFrame, column: str = CLASS) -> DataFrame:
    """One row ``(pct_p, n_p, pct_e, n_e, total)`` over the specimens.

    ``total`` counts rows with a known class; ``n_p``/``n_e`` count exact
    matches of ``'p'``/``'e'``; shares are ``ROUND(100 * n / total, 2)``.
    """
    return class_shares(df, column, CLASSES)


def share_report_from_csv(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """Standalone form: read the specimen CSV (header, inferred types) and report."""
    return share_report(read_csv(spark, path, null_value=null_value))


def mushroom_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens per class value, NULL and dirty spellings as their own groups."""
    return value_counts(read_table(spark, data_dir, TABLE), CLASS)


def attribute_shares(df: DataFrame, class_column: str = CLASS) -> DataFrame:
    """Rows and class shares per value of every attribute, batch or streaming.

    The 22 attributes are unpivoted next to the class and aggregated once;
    the partial aggregate runs before the shuffle, so the exchange carries
    one row per (attribute, value) per partition.  On a stream the state is
    one row per (attribute, value), bounded by the attributes' vocabularies.
    """
    narrow = df.select(col(class_column).alias("_class"), *[col(a) for a in ATTRIBUTES])
    long = narrow.unpivot(ids=["_class"], values=ATTRIBUTES,
                          variableColumnName="column_name", valueColumnName="value")
    aggs = class_share_columns(F.col("_class"), CLASSES)
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), aggs["total"], aggs["n_p"], aggs["n_e"],
        aggs["pct_p"], aggs["pct_e"],
    )


def mushroom_attribute_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every value of every attribute: its rows and their class shares."""
    return attribute_shares(read_table(spark, data_dir, TABLE))


def mushroom_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbering of every column's values by falling frequency (ties by text)."""
    df = read_table(spark, data_dir, TABLE)
    return category_ranks(df, [CLASS, *ATTRIBUTES])


def clean_code(code: Column) -> Column:
    """A specimen code without surrounding white space, in lower case; NULL if empty or ``?``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = F.translate(F.btrim(code, F.lit(" \t\n\x0b\x0c\r")), upper, lower)
    return F.when(~plain.isin("", "?"), plain)


def load_specimens(df: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Load the specimens of known class, cleaned, and set the others aside as they came.

    Writes two Parquet tables and returns every specimen cleaned, with ``valid``
    telling in which of them it is.
    """
    columns = [CLASS, *ATTRIBUTES]
    valid = F.coalesce(clean_code(col(CLASS)).isin(*CLASSES.values()), F.lit(False))
    cleaned = [clean_code(col(c)).alias(c) for c in columns]
    write_parquet(df.filter(valid).select(*cleaned), table_path)
    write_parquet(df.filter(~valid), quarantine_path)
    return df.select(*cleaned, valid.alias("valid"))


def mushroom_clean_load(spark: SparkSession, data_dir: str, table_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Clean the specimen table and load it, see :func:`load_specimens`."""
    return load_specimens(read_table(spark, data_dir, TABLE),
                          table_path or scratch_path(spark, "specimens"),
                          quarantine_path or scratch_path(spark, "specimens-set-aside"))


def mushroom_shard_sizes(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Rows per shard when the table is spread over ``n_shards`` without a key."""
    return shard_sizes(read_table(spark, data_dir, TABLE), n_shards)


def stage_shards(df: DataFrame, path: str, n_shards: int = 8) -> DataFrame:
    """Write ``df`` as ``n_shards`` Parquet files with identifier-safe names.

    ``class`` becomes ``answer`` and hyphens become underscores; a name
    collision fails before anything is written, and an existing target
    folder is an error that leaves it untouched.  Returns the shards read
    back.
    """
    clean = normalize_names(df)
    write_parquet(shard(clean, n_shards), path)
    return read_parquet(df.sparkSession, path)


def mushroom_stage_shards(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Stage the specimen table as 8 Parquet shards for the live share stream."""
    path = out_path or scratch_path(spark, "mushroom-shards")
    return stage_shards(read_table(spark, data_dir, TABLE), path)


def shard_stream(spark: SparkSession, shards_path: str, max_files: int | None = None) -> DataFrame:
    """The shards arriving under ``shards_path`` as a stream with the declared schema."""
    return conform(stream_parquet(spark, shards_path, SHARD_SCHEMA, max_files), SHARD_SCHEMA)


def live_shares_frame(spark: SparkSession, shards_path: str,
                      max_files: int | None = None) -> DataFrame:
    """Streaming share report over the shards arriving under ``shards_path``."""
    return share_report(shard_stream(spark, shards_path, max_files), SHARD_CLASS)


def live_shares(spark: SparkSession, shards_path: str, checkpoint: str, sink: str = "console",
                every: str | None = "3 seconds", available_now: bool = False,
                max_files: int | None = None, query_name: str | None = None,
                result_path: str | None = None) -> StreamingQuery:
    """Keep the poisonous and edible shares current while shards arrive.

    Emits the whole one-row result on each trigger with new data (complete
    mode).  The checkpoint records consumed files and the running counts, so
    after a stop the query resumes and every file counts exactly once; a
    file arriving late is counted like any other.  ``result_path`` keeps the
    result as files, see :func:`tabflow.streaming.publish`.
    """
    return publish(live_shares_frame(spark, shards_path, max_files), checkpoint, sink=sink,
                   every=every, available_now=available_now, query_name=query_name, result_path=result_path)


def live_attribute_shares(spark: SparkSession, shards_path: str, checkpoint: str,
                          sink: str = "console", every: str | None = "3 seconds",
                          available_now: bool = False, max_files: int | None = None,
                          query_name: str | None = None, result_path: str | None = None) -> StreamingQuery:
    """Keep the class shares of every attribute value current while shards arrive."""
    stream = shard_stream(spark, shards_path, max_files)
    return publish(attribute_shares(stream, SHARD_CLASS), checkpoint, sink=sink, every=every,
                   available_now=available_now, query_name=query_name, result_path=result_path)


# --------------------------------------------------------------------------
# Classifier
# --------------------------------------------------------------------------

def labelled(df: DataFrame) -> DataFrame:
    """Rows whose class is exactly ``'p'`` or ``'e'``, with the split column.

    The table has no identifier, so the split hashes the whole row: copies
    of a specimen land in the same part.
    """
    kept = df.filter(col(CLASS).isin("p", "e"))
    return assign_split(kept, [CLASS, *ATTRIBUTES], seed=SEED)


def fit_classifier(df: DataFrame):
    """Encode on the training part only and fit the logistic model.

    Returns ``(scored, features)``: every kept row with ``split``, ``label``
    (1.0 for poisonous) and ``prediction``, plus the slot names.
    """
    data = labelled(df)
    fitted = FeaturePipeline(categorical=ATTRIBUTES).fit(data.filter(F.col("split") == "train"))
    prepared = fitted.transform(data, label=col(CLASS) == "p", keep=["split"])
    model = classification.fit_logistic(prepared.filter(F.col("split") == "train"))
    return classification.classify(model, prepared), fitted.names


def _class_name(c):
    return F.when(c == 1.0, F.lit("p")).otherwise(F.lit("e"))


def mushroom_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out confusion counts ``(label, prediction, n)`` of the class model."""
    scored, _ = fit_classifier(read_table(spark, data_dir, TABLE))
    test = scored.filter(F.col("split") == "test").select(
        _class_name(F.col("label")).alias("label"),
        _class_name(F.col("prediction")).alias("prediction"),
    )
    return evaluation.confusion_matrix(test)


def mushroom_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out accuracy, as a share and a whole percent."""
    scored, _ = fit_classifier(read_table(spark, data_dir, TABLE))
    return evaluation.accuracy_by(scored, "split", with_pct=True)


def mushroom_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class counts among the held-out specimens."""
    scored, _ = fit_classifier(read_table(spark, data_dir, TABLE))
    test = scored.filter(F.col("split") == "test")
    return value_counts(test.select(_class_name(F.col("prediction")).alias("prediction")),
                        "prediction")
