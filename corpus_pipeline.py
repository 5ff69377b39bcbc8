"""From raw documents to packed training sequences, in five steps.

Bad documents go, one document of each near-duplicate group stays, credentials
are masked, sources are mixed to their target weights, and the result is packed
into sequences of equal length.  Every step is written as Parquet to the shared
folder in ``spark.checkpoint.dir`` and read again by the next, so a lost executor
never costs more than one step, and removed once the next step is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import mixing, packing, quality, secret_scan, simhash
from tabflow.session import discard, scratch_path
from tabflow.sources import read_table, write_parquet

MIX_WEIGHTS = (3, 1, 2)  # of the sources in code point order, in turn
MIX_RATIO = 1.5  # words of the mix for each word of the documents


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects; the cutoffs come from the labels table."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts, and count their characters anew."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their weights; a document is there once for each time it is taken."""
    return mixing.mix_documents(docs, MIX_WEIGHTS, MIX_RATIO)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in sequences of 1024 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_credentials),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all steps to the documents table in ``data_dir``; returns the packed pieces."""
    docs, before = read_table(spark, data_dir, "documents"), None
    for name, step in STAGES:
        path = write_parquet(step(spark, docs, data_dir), scratch_path(spark, name))
        if before:
            discard(spark, before)  # read for the last time
        docs, before = spark.read.parquet(path), path
    return docs
