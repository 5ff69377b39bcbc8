"""Exact duplicates by an extendible-hash index on the cluster's shared files.

Every document gets an index entry: the hash of its text and the text's size.
Texts whose hash occurs once have no copy and never move.  The others are dealt
over buckets, each a range of hashes.  Where a bucket holds more text than fits in
a page, the directory doubles and the bucket is split by one more bit, until all
fit; a hash that fills pages by itself gets a chain of them.  One task owns each
page and compares the texts in it byte by byte, so texts that only share a hash
stay apart.  At last the first text of each page in a chain is compared with those
of the other pages.

Only built-in functions are used, so all of it runs inside Spark's own engine.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.session import stored
from tabflow.sources import read_table

PAGE = 32 << 20  # bytes of text that one page of a bucket holds


def text_key(text: Column) -> Column:
    """The hash that places a text in the index."""
    return F.xxhash64(text)


def split_buckets(keys: DataFrame, page: int = PAGE) -> DataFrame:
    """Place keys in buckets of at most ``page`` bytes: ``(key, depth, prefix, pages)``.

    ``keys`` has one row ``(key, bytes)`` for each key.  A bucket holds the keys
    whose first ``depth`` bits are ``prefix``.  The directory starts with as many
    entries as full pages are needed, and doubles while a bucket is overfull.  A
    key with over half a page of text has a bucket of its own, with a chain of
    ``pages`` pages.
    """
    alone = F.col("bytes") > page // 2
    chains = keys.where(alone).select(
        "key", F.lit(64).alias("depth"), F.col("key").alias("prefix"),
        F.ceil(F.col("bytes") / F.lit(page)).cast("int").alias("pages"))
    rest = keys.where(~alone)
    total = rest.agg(F.sum("bytes")).first()[0] or 0
    depth = max(0, ceil(log2(total / page))) if total else 0
    placed = chains
    while True:
        prefix = F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("bigint")
        keyed = rest.select("key", "bytes", prefix.alias("prefix"))
        if total <= page:  # a single bucket
            overfull, fitting = None, keyed
        else:
            sizes = keyed.groupBy("prefix").agg((F.sum("bytes") > page).alias("overfull"))
            marked = stored(keyed.join(sizes, "prefix"), "exact-buckets")
            overfull, fitting = marked.where("overfull"), marked.where("not overfull")
        placed = placed.union(fitting.select("key", F.lit(depth), "prefix", F.lit(1)))
        if overfull is None or overfull.isEmpty():
            return placed
        rest, depth = overfull, depth + 1


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", page: int = PAGE) -> DataFrame:
    """One row for each document: ``(doc_id, keep_id, group_size, kept, text_sha256)``.

    Documents with the same text, byte for byte, form a group, and the one with the
    largest id is kept.  NULL counts as the empty text, and a NULL id as the
    smallest.  Of repeated rows with the largest id one is kept.  No documents give
    no rows; other columns play no part.  ``docs`` is read twice and must give the
    same rows each time.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), body.alias("text"))
    rows = rows.select("doc_id", "text", text_key(F.col("text")).cast("bigint").alias("key"),
                       F.sha2("text", 256).alias("text_sha256"))
    entries = stored(rows.select("doc_id", "key", "text_sha256", F.octet_length("text").alias("bytes")),
                      "exact-entries")
    repeated = stored(
        entries.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("bytes") + 16).alias("bytes"))
        .where("n > 1").drop("n"), "exact-keys")
    directory = stored(split_buckets(repeated, page), "exact-directory")
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism,
                ceil((repeated.agg(F.sum("bytes")).first()[0] or 0) / page))

    owned = (
        rows.join(directory, "key")
        .withColumn("page", F.pmod(F.xxhash64("doc_id"), F.col("pages")))
        .repartition(tasks, "depth", "prefix", "page")
    )
    equal = Window.partitionBy("depth", "prefix", "page", "key", "text").orderBy(F.desc("doc_id"))
    everyone = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.row_number().over(equal) == 1
    compared = (
        owned.withColumn("first", first)
        .withColumn("keep_id", F.first("doc_id").over(everyone))
        .withColumn("group_size", F.count(F.lit(1)).over(everyone))
        .select("doc_id", "keep_id", "group_size", "first", "text_sha256", "key", "pages",
                F.when(F.col("first") & (F.col("pages") > 1), F.col("text")).alias("head"))
    )
    compared = stored(compared, "exact-pages")

    chains = compared.where("pages > 1")
    merged = chains.where("first").groupBy("key", "head").agg(
        F.max("keep_id").alias("top"), F.sum("group_size").alias("total"), F.first("text_sha256").alias("text_sha256"))
    chained = chains.join(merged.drop("head"), ["key", "text_sha256"]).select(
        "doc_id", F.col("top").alias("keep_id"), F.col("total").alias("group_size"),
        (F.col("first") & F.col("doc_id").eqNullSafe(F.col("top"))).alias("kept"), "text_sha256")
    single = entries.join(repeated, "key", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    paged = compared.where("pages = 1").select(
        "doc_id", "keep_id", "group_size", F.col("first").alias("kept"), "text_sha256")
    return single.union(paged).union(chained)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    return find_copies(read_table(spark, data_dir, "documents"))
