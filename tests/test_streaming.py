"""Streams over arriving files equal the batch result, also across restarts."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tabflow.operators.profiling import class_shares
from tabflow.plans import mushrooms, tweets
from tabflow.sources import read_parquet
from tabflow.streaming import drain, read_result


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_live_count_skips_missing_bad_and_broken_followers(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    # Made-up feed records for the test: one valid count, one absent, one
    # non-integer, one zero and one broken line.
    with open(os.path.join(feed, "part-0.json"), "w") as fh:
        fh.write('{"msg": "a", "user_id": 1, "followers": 5}\n')
        fh.write('{"msg": "b", "user_id": 2}\n')
        fh.write('{"msg": "c", "user_id": 3, "followers": "x"}\n')
        fh.write('{"msg": "d", "user_id": 4, "followers": 0}\n')
        fh.write('{"msg": "e", "user_id": \n')
    name = _name("live_count")
    drain(tweets.live_count(spark, feed, os.path.join(scratch, "ckpt"), sink="memory",
                            available_now=True, query_name=name))
    assert spark.table(name).first().total == 2
    landed = os.path.join(scratch, "landed")
    drain(tweets.land_feed(spark, feed, landed, os.path.join(scratch, "ckpt2"),
                           available_now=True))
    rows = {r.msg: r for r in read_parquet(spark, landed).collect()}
    assert len(rows) == 5 and None in rows
    assert (rows["c"].user_id, rows["c"].followers) == (3, None)
    assert (rows["b"].user_id, rows["b"].followers) == (2, None)
    assert rows[None].user_id is None and rows[None].followers is None


def _specimens(spark, n: int, offset: int):
    rows = [("p" if i % 3 else "e", *["x"] * len(mushrooms.ATTRIBUTES)) for i in range(offset, offset + n)]
    rows += [(None, *["y"] * len(mushrooms.ATTRIBUTES)), ("P", *["z"] * len(mushrooms.ATTRIBUTES))]
    cols = ", ".join(f"`{c}` string" for c in ["class", *mushrooms.ATTRIBUTES])
    return spark.createDataFrame(rows, cols)


def test_live_shares_equal_batch_across_restart_and_late_files(spark, scratch):
    shards = os.path.join(scratch, "shards")
    ckpt = os.path.join(scratch, "ckpt")
    first = _specimens(spark, 400, 0)
    mushrooms.stage_shards(first, os.path.join(shards, "a"))
    name = _name("live_shares")
    drain(mushrooms.live_shares(spark, f"{shards}/*/*.parquet", ckpt, sink="memory",
                                available_now=True, max_files=3, query_name=name))
    assert spark.table(name).collect() == mushrooms.share_report(first).collect()

    # New shards arrive while the query is stopped; the restart resumes from
    # the checkpoint and counts each file exactly once.
    late = _specimens(spark, 250, 400)
    mushrooms.stage_shards(late, os.path.join(shards, "b"))
    name2 = _name("live_shares")
    drain(mushrooms.live_shares(spark, f"{shards}/*/*.parquet", ckpt, sink="memory",
                                available_now=True, max_files=3, query_name=name2))
    both = first.unionByName(late)
    assert spark.table(name2).collect() == mushrooms.share_report(both).collect()


def test_landing_is_exactly_once_across_restart(spark, scratch):
    feed = os.path.join(scratch, "feed")
    table = os.path.join(scratch, "table")
    ckpt = os.path.join(scratch, "ckpt")
    # Made-up tweets for the test, including a repeated delivery.
    rows = [(f"msg {i} é", "Mon Jun 01 10:11:12 +0000 2026", "src", "true", i % 7, i)
            for i in range(300)]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, tweets.FEED_SCHEMA)
    df.filter("followers < 150").repartition(3).write.json(os.path.join(feed, "a"))
    drain(tweets.land_feed(spark, f"{feed}/*", table, ckpt, available_now=True, max_files=1))
    df.filter("followers >= 150").repartition(2).write.json(os.path.join(feed, "b"))
    drain(tweets.land_feed(spark, f"{feed}/*", table, ckpt, available_now=True, max_files=1))
    landed = read_parquet(spark, table)
    assert landed.columns == [f.name for f in tweets.FEED_SCHEMA.fields]
    assert sorted(landed.collect()) == sorted(df.collect())


def test_share_report_is_the_batch_function_on_streams(spark):
    df = _specimens(spark, 10, 0)
    r = class_shares(df, "class", mushrooms.CLASSES).first()
    assert r.total == 11 and r.n_p + r.n_e == 10
    assert df.filter(F.col("class").isNull()).count() == 1


def test_live_attribute_shares_equal_batch_across_restart(spark, scratch):
    shards = os.path.join(scratch, "shards")
    ckpt = os.path.join(scratch, "ckpt")
    first, late = _specimens(spark, 120, 0), _specimens(spark, 80, 120)
    mushrooms.stage_shards(first, os.path.join(shards, "a"))
    drain(mushrooms.live_attribute_shares(spark, f"{shards}/*/*.parquet", ckpt, sink="memory",
                                          available_now=True, max_files=3,
                                          query_name=_name("attr")))
    mushrooms.stage_shards(late, os.path.join(shards, "b"))
    name = _name("attr")
    drain(mushrooms.live_attribute_shares(spark, f"{shards}/*/*.parquet", ckpt, sink="memory",
                                          available_now=True, max_files=3, query_name=name))
    batch = mushrooms.attribute_shares(first.unionByName(late))
    assert sorted(spark.table(name).collect()) == sorted(batch.collect())


def test_files_with_old_timestamps_are_counted(spark, scratch):
    feed, ckpt = os.path.join(scratch, "feed"), os.path.join(scratch, "ckpt")
    os.makedirs(feed)

    def deliver(name: str, rows: int, days_old: int) -> None:
        path = os.path.join(feed, name)
        with open(path, "w") as fh:  # made-up feed records for the test
            fh.writelines(f'{{"tweet_id": {k}, "followers": 1}}\n' for k in range(rows))
        when = os.stat(path).st_mtime - 86400 * days_old
        os.utime(path, (when, when))

    deliver("a.json", 5, 0)
    drain(tweets.live_count(spark, feed, ckpt, sink="memory", query_name=_name("old")))
    deliver("b.json", 7, 30)
    deliver("c.json", 2, 0)
    name = _name("old")
    drain(tweets.live_count(spark, feed, ckpt, sink="memory", query_name=name))
    assert spark.table(name).first().total == 14


def test_hourly_counts_take_copies_once_across_a_restart(spark, scratch):
    feed, ckpt = os.path.join(scratch, "feed"), os.path.join(scratch, "ckpt")
    # Made-up tweets for the test: an offset from UTC, a day that doesn't exist, a wrong weekday.
    rows = [(1, "Mon Jun 01 10:11:12 +0000 2026"), (2, "2026-06-01T10:59:59Z"), (3, "Sun Jun 01 12:00:00 +0130 2026"),
            (4, "Mon Feb 30 10:11:12 +0000 2026"), (5, None), (6, "yesterday")]
    df = spark.createDataFrame(rows, "tweet_id long, date string")
    df.write.json(os.path.join(feed, "a"))
    drain(tweets.live_hourly_counts(spark, f"{feed}/*", ckpt, sink="memory", query_name=_name("hourly")))
    df.union(spark.createDataFrame([(7, "2026-06-01T11:00:00Z")], df.schema)).write.json(os.path.join(feed, "b"))
    name = _name("hourly")
    drain(tweets.live_hourly_counts(spark, f"{feed}/*", ckpt, sink="memory", query_name=name))
    got = {r.hour and r.hour.hour: r.n_tweets for r in spark.table(name).collect()}
    assert got == {10: 3, 11: 1, None: 3}
    assert "tweets" not in [t.name for t in spark.catalog.listTables()]


def test_a_failing_stream_raises_to_its_caller(spark, scratch):
    feed = os.path.join(scratch, "feed")
    spark.range(3).write.json(feed)
    broken = "SELECT count(raise_error('made-up failure')) AS n FROM tweets"
    with pytest.raises(RuntimeError, match="made-up failure"):
        drain(tweets.live_hourly_counts(spark, feed, os.path.join(scratch, "ckpt"), broken, sink="memory",
                                        query_name=_name("broken")))


def test_results_outlive_a_restart_without_new_files(spark, scratch):
    feed, shards = os.path.join(scratch, "feed"), os.path.join(scratch, "shards")
    # Made-up tweets for the test; the last one is a copy.
    rows = [(k, k % 4, "2026-06-01T10:59:59Z", 10 * k if k % 3 else None) for k in range(40)]
    df = spark.createDataFrame([*rows, rows[7]], "tweet_id long, user_id long, date string, followers long")
    df.repartition(4).write.json(os.path.join(feed, "a"))
    mushrooms.stage_shards(_specimens(spark, 60, 0), shards)
    for live, source in ((tweets.live_count, f"{feed}/*"), (tweets.live_hourly_counts, f"{feed}/*"),
                         (tweets.live_authors, f"{feed}/*"), (mushrooms.live_shares, shards),
                         (mushrooms.live_attribute_shares, shards)):
        result, ckpt = (os.path.join(scratch, f"{live.__name__}-{kind}") for kind in ("result", "state"))
        assert read_result(spark, result) is None
        drain(live(spark, source, ckpt, result_path=result, max_files=1))
        first = sorted(map(str, read_result(spark, result).collect()))
        assert first
        assert len([f for f in os.listdir(result) if f.startswith("result-")]) == 2  # of four batches or more
        drain(live(spark, source, ckpt, result_path=result))
        assert sorted(map(str, read_result(spark, result).collect())) == first
    df.where("tweet_id < 3").write.json(os.path.join(feed, "b"))
    drain(tweets.live_count(spark, f"{feed}/*", os.path.join(scratch, "live_count-state"),
                            result_path=os.path.join(scratch, "live_count-result")))
    assert read_result(spark, os.path.join(scratch, "live_count-result")).first().total == 27 + 2


def test_half_a_result_is_not_read(spark, scratch):
    spark.range(3).write.parquet(os.path.join(scratch, "result-000000000001-a"))
    spark.range(9).write.parquet(os.path.join(scratch, "result-000000000002-b"))
    os.remove(os.path.join(scratch, "result-000000000002-b", "_SUCCESS"))
    assert read_result(spark, scratch).count() == 3


def test_clean_tweets_are_landed_once_across_a_restart(spark, scratch):
    feed, table, ckpt = (os.path.join(scratch, name) for name in ("feed", "table", "state"))
    # Made-up tweets for the test.
    rows = [(1, "2026-06-01T23:59:59Z", " Web\t", "TRUE"), (2, "never", "", "maybe"), (3, "2026-06-02T00:00:00Z", None, "false ")]
    df = spark.createDataFrame(rows, "tweet_id long, date string, source string, isRetweeted string")
    df.write.json(os.path.join(feed, "a"))
    drain(tweets.land_clean_tweets(spark, f"{feed}/*", table, ckpt))
    df.write.json(os.path.join(feed, "b"))  # the whole feed again
    drain(tweets.land_clean_tweets(spark, f"{feed}/*", table, ckpt))
    got = {r.tweet_id: (str(r.day), r.client, r.is_retweet) for r in tweets.read_clean_tweets(spark, table).collect()}
    assert got == {1: ("2026-06-01", "web", True), 2: ("None", None, None), 3: ("2026-06-02", None, False)}
    assert tweets.read_clean_tweets(spark, table).count() == 3
