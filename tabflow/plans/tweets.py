"""Tweet feed jobs: per-author and per-client counts, and the declared feed schema.

The feed re-delivers some tweets; every delivered row counts.  The live
count and the landing job read the feed as JSON-lines files arriving in a
watched folder, with the declared record schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabflow.operators.profiling import value_counts
from tabflow.operators.relational import sql
from tabflow.sources import read_table
from tabflow.streaming import conform, land_parquet, publish, running_count, stream_json

TABLE = "tweets"

# Declared schema of a tweet record in the JSON-lines feed, in field order.
FEED_SCHEMA = T.StructType([
    T.StructField("msg", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("isRetweeted", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("followers", T.LongType()),
])

# The feed's records with the tweet's id, for jobs that count re-delivered tweets once.
IDENTIFIED_SCHEMA = T.StructType([T.StructField("tweet_id", T.LongType()), *FEED_SCHEMA.fields])

# Statement that the live hourly counts run over the named stream.
HOURLY_SQL = "SELECT hour, count(*) AS n_tweets FROM tweets GROUP BY hour"


def _clean_sql(column: str) -> str:
    """DuckDB expression of :func:`clean_word`."""
    return (f"nullif(translate(trim({column}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), "
            "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')")


_DUCK_TIME = """coalesce(try_strptime(date, '%a %b %d %H:%M:%S %z %Y'),
                timezone('UTC', try_strptime(date, '%Y-%m-%dT%H:%M:%SZ')))"""

# Reference SQL: distinct tweets per UTC hour.
HOURLY_COUNTS_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', {_DUCK_TIME})) AS hour, COUNT(DISTINCT tweet_id) AS n_tweets
FROM tweets GROUP BY 1
"""

# Reference SQL: every tweet once, cleaned.
CLEAN_TWEETS_SQL = f"""
WITH t AS (SELECT DISTINCT tweet_id, msg, date, source, isRetweeted, user_id, followers FROM tweets),
c AS (SELECT *, timezone('UTC', {_DUCK_TIME}) AS instant, {_clean_sql('source')} AS client, {_clean_sql('isRetweeted')} AS again
      FROM t)
SELECT tweet_id, CAST(instant AS DATE) AS day, instant AS posted, user_id, followers, client,
       CASE again WHEN 'true' THEN true WHEN 'false' THEN false END AS is_retweet, msg
FROM c
"""

# Reference SQL: followers of each author now, and gained since the oldest tweet that tells.
AUTHORS_SQL = """
WITH t AS (SELECT DISTINCT tweet_id, user_id, followers FROM tweets)
SELECT user_id, COUNT(*) AS n_tweets, MAX(tweet_id) AS last_tweet_id,
       arg_max(followers, tweet_id) FILTER (followers IS NOT NULL) AS followers,
       arg_max(followers, tweet_id) FILTER (followers IS NOT NULL)
         - arg_min(followers, tweet_id) FILTER (followers IS NOT NULL) AS gained
FROM t GROUP BY user_id
"""

# Reference SQL: the ten most used hashtags of each UTC day.
HASHTAG_TRENDS_SQL = f"""
WITH t AS (SELECT DISTINCT tweet_id, user_id, CAST(timezone('UTC', {_DUCK_TIME}) AS DATE) AS day,
             unnest(regexp_extract_all(msg, '#([\\p{{L}}\\p{{M}}\\p{{Nd}}_]+)', 1)) AS tag FROM tweets),
c AS (SELECT day, lower(tag) AS tag, COUNT(DISTINCT tweet_id) AS n_tweets, COUNT(DISTINCT user_id) AS n_authors
      FROM t WHERE day IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY n_tweets DESC, tag) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, tag, n_tweets, n_authors FROM r WHERE rank <= 10
"""

# Reference SQL: delivered tweets per author.
USER_COUNTS_SQL = "SELECT user_id, COUNT(*) AS n FROM tweets GROUP BY user_id"

# Reference SQL: tweets per posting client.
SOURCE_COUNTS_SQL = "SELECT source, COUNT(*) AS n FROM tweets GROUP BY source"

# Reference SQL: the landed feed equals the table's declared fields.
LANDED_FEED_SQL = "SELECT msg, date, source, isRetweeted, user_id, followers FROM tweets"

# Reference SQL: non-NULL follower counts over the whole feed.
LIVE_COUNT_SQL = "SELECT COUNT(followers) AS total FROM tweets"


def tweet_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered tweets per author, to find the busiest accounts.

    A plain grouped count: Spark counts per partition before the shuffle,
    so an account writing a large share of the feed costs one partial row
    per partition, not a hot task.
    """
    return value_counts(read_table(spark, data_dir, TABLE), "user_id")


def tweet_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets per posting client; spellings compare exactly and NULL is a group."""
    return value_counts(read_table(spark, data_dir, TABLE), "source")


def posted_at(date: Column) -> Column:
    """Client time as a timestamp, NULL if it has neither of the feed's two forms or doesn't exist.

    The forms are ``Mon Jun 01 10:11:12 +0000 2026``, whose weekday is not
    checked, and ``2026-06-01T10:11:12Z``.
    """
    months = "JanFebMarAprMayJunJulAugSepOctNovDec"
    worded = (r"\A[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) "
              r"(\d{2}:\d{2}:\d{2}) ([+-]\d{2})(\d{2}) (\d{4})\z")
    part = [F.regexp_extract(date, worded, i) for i in range(7)]
    month = F.lpad(((F.instr(F.lit(months), part[1]) + 2) / 3).cast("int").cast("string"), 2, "0")
    iso = F.concat(part[6], F.lit("-"), month, F.lit("-"), part[2], F.lit("T"), part[3], part[4], F.lit(":"), part[5])
    return (F.when(date.rlike(r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"), date)
            .when(part[0] != "", iso).try_cast("timestamp"))


def tweet_hashtag_trends(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` hashtags of each UTC day: ``(day, rank, tag, n_tweets, n_authors)``.

    Copies of a tweet count once.  Tweets are counted per author first, then the
    authors per tag, so both shuffles carry partial counts and a tag or author
    that is everywhere makes no hot task.
    """
    hashtags = F.regexp_extract_all("msg", F.lit(r"#([\p{L}\p{M}\p{Nd}_]+)"), F.lit(1))
    tags = read_table(spark, data_dir, TABLE).select(
        F.unix_seconds(posted_at(F.col("date"))).alias("s"),
        "tweet_id", "user_id", F.explode(F.array_distinct(F.transform(hashtags, F.lower))).alias("tag"),
    ).filter(F.col("s").isNotNull()).select(
        F.date_from_unix_date(F.floor(F.col("s") / 86400).cast("int")).alias("day"), "tweet_id", "user_id", "tag")
    counts = (
        tags.distinct().groupBy("day", "tag", "user_id").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("day", "tag").agg(F.sum("n").alias("n_tweets"), F.count(F.lit(1)).alias("n_authors"))
    )
    place = Window.partitionBy("day").orderBy(F.col("n_tweets").desc(), "tag")
    return counts.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= top).select(
        "day", "rank", "tag", "n_tweets", "n_authors")


def feed(spark: SparkSession, feed_path: str, max_files: int | None = None,
         schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """The JSON-lines tweet feed under ``feed_path`` as a typed stream."""
    return conform(stream_json(spark, feed_path, schema, max_files), schema)


def live_hourly_counts(spark: SparkSession, feed_path: str, checkpoint: str, statement: str = HOURLY_SQL,
                       sink: str = "console", every: str | None = "3 seconds", available_now: bool = False,
                       max_files: int | None = None, query_name: str | None = None,
                       result_path: str | None = None) -> StreamingQuery:
    """Keep the result of an SQL ``statement`` over the stream ``tweets`` current.

    The stream has each tweet once, with ``hour``: the start of its UTC hour,
    NULL without a usable date.  By default tweets are counted per hour.
    """
    stream = without_copies(spark, feed_path, max_files)
    seconds = F.unix_seconds(posted_at(F.col("date")))
    hours = stream.withColumn("hour", F.timestamp_seconds(F.floor(seconds / 3600) * 3600))
    result = sql(spark, statement, tweets=hours)
    return publish(result, checkpoint, sink=sink, every=every, available_now=available_now, query_name=query_name,
                   result_path=result_path)


def without_copies(spark: SparkSession, feed_path: str, max_files: int | None = None) -> DataFrame:
    """The feed as a stream that has each tweet once.

    Ids stay in the state for good, because a copy may arrive however late; keep a
    long feed's state in RocksDB.
    """
    return feed(spark, feed_path, max_files, IDENTIFIED_SCHEMA).dropDuplicates(["tweet_id"])


def clean_word(text: Column) -> Column:
    """A word without surrounding white space, in lower case; NULL if nothing is left."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.nullif(F.translate(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), upper, lower), F.lit(""))


def land_clean_tweets(spark: SparkSession, feed_path: str, table_path: str, checkpoint: str,
                      every: str | None = "3 seconds", available_now: bool = False,
                      max_files: int | None = None) -> StreamingQuery:
    """Land every tweet of the feed once in a typed Parquet table with a folder for each UTC day."""
    posted = posted_at(F.col("date"))
    retweeted = clean_word(F.col("isRetweeted"))
    clean = without_copies(spark, feed_path, max_files).select(
        "tweet_id", F.date_from_unix_date(F.floor(F.unix_seconds(posted) / 86400).cast("int")).alias("day"),
        posted.alias("posted"), "user_id", "followers", clean_word(F.col("source")).alias("client"),
        F.when(retweeted == "true", True).when(retweeted == "false", False).alias("is_retweet"), "msg")
    return land_parquet(clean, table_path, checkpoint, every=every, available_now=available_now, partition_by=["day"])


def read_clean_tweets(spark: SparkSession, table_path: str) -> DataFrame:
    """The table that :func:`land_clean_tweets` fills."""
    return spark.read.parquet(table_path).select(
        "tweet_id", F.col("day").cast("date").alias("day"), "posted", "user_id", "followers", "client",
        "is_retweet", "msg")


def live_authors(spark: SparkSession, feed_path: str, checkpoint: str, result_path: str,
                 every: str | None = "3 seconds", available_now: bool = False,
                 max_files: int | None = None) -> StreamingQuery:
    """Keep each author's followers, and how many were gained, current while tweets arrive.

    A larger ``tweet_id`` is a newer tweet, whatever the order of arrival; tweets
    without a follower count say nothing about followers.  The table is replaced as
    a whole with every batch, see :func:`tabflow.streaming.read_result`.
    """
    known = F.when(F.col("followers").isNotNull(), F.col("tweet_id"))
    now = F.max_by("followers", known)
    authors = without_copies(spark, feed_path, max_files).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_tweets"), F.max("tweet_id").alias("last_tweet_id"), now.alias("followers"),
        (now - F.min_by("followers", known)).alias("gained"))
    return publish(authors, checkpoint, every=every, available_now=available_now, result_path=result_path)


def live_count(spark: SparkSession, feed_path: str, checkpoint: str, sink: str = "console",
               every: str | None = "3 seconds", available_now: bool = False,
               max_files: int | None = None, query_name: str | None = None,
               result_path: str | None = None) -> StreamingQuery:
    """Running count of tweets that carry a follower count.

    ``total`` counts non-NULL ``followers`` values (absent, non-integer and
    broken records are NULL); re-delivered tweets each count.
    """
    counts = running_count(feed(spark, feed_path, max_files), "followers", "total")
    return publish(counts, checkpoint, sink=sink, every=every,
                   available_now=available_now, query_name=query_name, result_path=result_path)


def land_feed(spark: SparkSession, feed_path: str, table_path: str, checkpoint: str,
              every: str | None = "3 seconds", available_now: bool = False,
              max_files: int | None = None) -> StreamingQuery:
    """Land the feed in a typed Parquet table, each file exactly once across restarts."""
    return land_parquet(feed(spark, feed_path, max_files), table_path, checkpoint,
                        every=every, available_now=available_now)
