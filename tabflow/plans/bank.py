"""Bank marketing call jobs: profiles, correlations, standardised features, PCA and a classifier.

The response ``y`` is ``'yes'`` or ``'no'``; missing category values are
written ``'unknown'`` and are ordinary values.  ``pdays`` uses 999 for "never
contacted", also an ordinary value.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabflow.functions import col
from tabflow.operators import classification, evaluation
from tabflow.operators.cleaning import drop_columns, rename
from tabflow.operators.features import FeaturePipeline, assign_split, fit_standardizer
from tabflow.operators.profiling import class_shares, corr_matrix, describe, value_counts
from tabflow.operators.relational import number_within
from tabflow.plans.sql_text import corr_sql, pct_sql
from tabflow.session import scratch_path
from tabflow.sources import read_csv, read_parquet, read_table
from tabflow.streaming import drain, land_parquet, stream_parquet

TABLE = "bank_calls"
KEY = "call_id"
LABEL = "y"
# Numeric call attributes and economic indicators used as features.
NUMERIC = [
    "age", "duration", "campaign", "pdays", "previous", "emp_var_rate", "cons_price_idx",
    "cons_conf_idx", "euribor3m", "nr_employed",
]
# Categorical attributes used as features; month and day_of_week are not used.
CATEGORICAL = ["job", "marital", "education", "default", "housing", "loan", "contact", "poutcome"]
CALENDAR = ["month", "day_of_week"]
N_COMPONENTS = 4
SEED = 42

# Declared column types of the ';'-separated call file, in file order.
FILE_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("job", T.StringType()),
    T.StructField("marital", T.StringType()),
    T.StructField("education", T.StringType()),
    T.StructField("default", T.StringType()),
    T.StructField("housing", T.StringType()),
    T.StructField("loan", T.StringType()),
    T.StructField("contact", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("campaign", T.IntegerType()),
    T.StructField("pdays", T.IntegerType()),
    T.StructField("previous", T.IntegerType()),
    T.StructField("poutcome", T.StringType()),
    T.StructField("emp_var_rate", T.DoubleType()),
    T.StructField("cons_price_idx", T.DoubleType()),
    T.StructField("cons_conf_idx", T.DoubleType()),
    T.StructField("euribor3m", T.DoubleType()),
    T.StructField("nr_employed", T.DoubleType()),
    T.StructField("y", T.StringType()),
])


# Reference SQL: calls per response value.
CLASS_BALANCE_SQL = "SELECT y, COUNT(*) AS n FROM bank_calls GROUP BY y"

# Reference SQL: positive responses per job.
RESPONSE_BY_JOB_SQL = f"""
WITH c AS (SELECT job, COUNT(y) AS total,
                  CAST(SUM(CASE WHEN y = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS n_yes
           FROM bank_calls GROUP BY job)
SELECT job, total, n_yes,
       {pct_sql('n_yes', 'total')} AS pct_yes
FROM c
"""

# Reference SQL: correlation of every ordered pair of numeric columns.
CORR_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, {corr_sql(f'CAST({a} AS DOUBLE)', f'CAST({b} AS DOUBLE)')}"
    f" AS r FROM bank_calls"
    for a in NUMERIC for b in NUMERIC
)

# Reference SQL: numeric columns standardised by mean and sample deviation.
STANDARDIZED_SQL = "SELECT call_id, " + ", ".join(
    f"CASE WHEN stddev_samp({c}) OVER () = 0 THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER () END AS z_{c}"
    for c in NUMERIC
) + " FROM bank_calls"

# Reference SQL: profile of every column of the call file.
DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column, COUNT(\"{f.name}\") AS count, "
    + (f"avg(\"{f.name}\") AS mean, stddev_samp(\"{f.name}\") AS stddev, "
       if not isinstance(f.dataType, T.StringType)
       else "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, ")
    + f"CAST(min(\"{f.name}\") AS VARCHAR) AS min, CAST(max(\"{f.name}\") AS VARCHAR) AS max "
    f"FROM bank_calls"
    for f in FILE_SCHEMA.fields
)

# Reference SQL: the training table.
TRAINING_TABLE_SQL = "SELECT * EXCLUDE (month, day_of_week, y), y AS label FROM bank_calls"

# Reference SQL: the call file read back equals the table.
CALL_FILE_SQL = "SELECT * FROM bank_calls"


def read_call_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the ';'-separated call file with its header into the declared types."""
    return read_csv(spark, path, schema=FILE_SCHEMA, sep=";")


def describe_calls(df: DataFrame) -> DataFrame:
    """Profile of every column: count, mean, sample stddev, min, max."""
    return describe(df)


def bank_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calls as the response model takes them: no calendar columns, ``y`` named ``label``."""
    return rename(drop_columns(read_table(spark, data_dir, TABLE), CALENDAR), {LABEL: "label"})


def bank_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per response value, NULL forming a group."""
    return value_counts(read_table(spark, data_dir, TABLE), LABEL)


def bank_response_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive responses and their percentage per job category."""
    shares = class_shares(read_table(spark, data_dir, TABLE), LABEL, {"yes": "yes"}, by=["job"])
    return shares.select("job", "total", "n_yes", "pct_yes")


def bank_split_balance(spark: SparkSession, data_dir: str, weights=(0.7, 0.3),
                       seed: int = SEED) -> DataFrame:
    """Response counts in the training and test parts of the keyed split."""
    df = assign_split(read_table(spark, data_dir, TABLE), [KEY], weights, seed)
    return df.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("n"))


def bank_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns except the id."""
    df = read_table(spark, data_dir, TABLE).drop(*CALENDAR)
    return corr_matrix(df, NUMERIC)


def bank_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """``z_<column>`` per numeric column, by mean and sample deviation over all calls."""
    df = read_table(spark, data_dir, TABLE)
    exprs = [col(c) for c in NUMERIC]
    scaler = fit_standardizer(df, NUMERIC, exprs)
    zs = scaler.columns(exprs)
    return df.select(KEY, *[z.alias(f"z_{c}") for c, z in zip(NUMERIC, zs)])


# Response features: numeric columns and one-hot categories, each slot
# standardised, then projected on the top principal components.
RESPONSE_FEATURES = FeaturePipeline(numeric=NUMERIC, categorical=CATEGORICAL,
                                    standardize=True, components=N_COMPONENTS)


def bank_pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings and explained variance shares of the top four components."""
    fitted = RESPONSE_FEATURES.fit(read_table(spark, data_dir, TABLE))
    return fitted.components.table(spark)


def bank_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each call's coordinates on the top four components."""
    df = read_table(spark, data_dir, TABLE)
    fitted = RESPONSE_FEATURES.fit(df)
    values = vector_to_array("features")
    return fitted.transform(df, keep=[KEY]).select(KEY, *[values[j].alias(n) for j, n in enumerate(fitted.names)])


def fit_response_model(df: DataFrame, features: FeaturePipeline = RESPONSE_FEATURES):
    """Split, then fit encoding, scaling, components and logistic model on train.

    Returns every call scored with its id, ``split``, ``y``, ``label``,
    ``prediction`` and ``probability``.
    """
    model, _, prepared = _fit_on_train(df, features)
    return classification.classify(model, prepared)


def _fit_on_train(df: DataFrame, features: FeaturePipeline):
    data = assign_split(df, [KEY], seed=SEED)
    fitted = features.fit(data.filter(F.col("split") == "train"))
    prepared = fitted.transform(data, label=col(LABEL) == "yes",
                                keep=[KEY, "split", col(LABEL).alias("y")])
    return classification.fit_logistic(prepared.filter(F.col("split") == "train")), fitted, prepared


def save_response_model(df: DataFrame, path: str) -> str:
    """Fit the response model on the training part of ``df`` and save it under ``path``."""
    model, fitted, _ = _fit_on_train(df, RESPONSE_FEATURES)
    RESPONSE_FEATURES.save(df.sparkSession, fitted, f"{path}/features")
    model.write().save(f"{path}/classifier")
    return path


def score_arriving_calls(calls: DataFrame, model_path: str, table_path: str, checkpoint: str,
                         every: str | None = "3 seconds", available_now: bool = False) -> StreamingQuery:
    """Score a stream of calls by a saved response model and append them to a Parquet table.

    Each call gives one row ``(call_id, label, probability, prediction)``, also
    across stops and restarts; ``label`` is the response as it came and plays no
    part.  Nothing is fitted here.
    """
    spark = calls.sparkSession
    features = RESPONSE_FEATURES.load(spark, f"{model_path}/features")
    model = LogisticRegressionModel.load(f"{model_path}/classifier")
    scored = classification.classify(model, features.transform(calls, keep=[KEY, col(LABEL).alias("label")]))
    result = scored.select(KEY, "label", F.get("probability", F.lit(1)).alias("probability"),
                           _answer(F.col("prediction")).alias("prediction"))
    return land_parquet(result, table_path, checkpoint, every=every, available_now=available_now)


def bank_live_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the response model, then score every call of the table as it arrives, once each."""
    calls = read_table(spark, data_dir, TABLE)
    model = save_response_model(calls, scratch_path(spark, "response-model"))
    arriving = stream_parquet(spark, f"{data_dir.rstrip('/')}/{TABLE}*.parquet", calls.schema)
    table = scratch_path(spark, "scored-calls")
    drain(score_arriving_calls(arriving, model, table, scratch_path(spark, "scored-calls-state")))
    return read_parquet(spark, table)


def _answer(c):
    return F.when(c == 1.0, F.lit("yes")).otherwise(F.lit("no"))


def bank_pca_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out confusion counts ``(label, prediction, n)`` of the response model."""
    scored = fit_response_model(read_table(spark, data_dir, TABLE))
    test = scored.filter(F.col("split") == "test").select(
        F.col("y").alias("label"), _answer(F.col("prediction")).alias("prediction"))
    return evaluation.confusion_matrix(test)


def bank_pca_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out accuracy of the response model, share and whole percent."""
    scored = fit_response_model(read_table(spark, data_dir, TABLE))
    return evaluation.accuracy_by(scored, "split", with_pct=True)



# What is known before a call: its duration is not.
RANKING_FEATURES = replace(RESPONSE_FEATURES, numeric=[c for c in NUMERIC if c != "duration"])


def bank_call_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive responses reached by calling the most promising held-out clients first.

    One row per tenth of the ranked calls: ``(decile, n, n_yes, yes_share,
    cum_yes_share)``.  The calls are numbered over range-partitioned slices, so
    no task sorts them all; only the ten groups meet in one window.
    """
    scored = fit_response_model(read_table(spark, data_dir, TABLE), RANKING_FEATURES)
    test = scored.filter(F.col("split") == "test").select(
        KEY, "y", F.get("probability", F.lit(1)).alias("chance"), F.lit(0).alias("all"))
    ranked = number_within(test, "all", [F.col("chance").desc(), F.col(KEY).asc()], "place", dtype="bigint")
    total = ranked.count()
    tenths = ranked.groupBy((F.floor(10 * F.col("place") / F.lit(total)) + 1).cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == "yes").alias("n_yes"))
    everything = Window.partitionBy(F.lit(0))  # over ten rows
    so_far = everything.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return tenths.select(
        "decile", "n", "n_yes", (F.col("n_yes") / F.col("n")).alias("yes_share"),
        F.try_divide(F.sum("n_yes").over(so_far), F.sum("n_yes").over(everything)).alias("cum_yes_share"))
