"""Command-line jobs: ``python -m tabflow <command> ...`` (or via ``spark-submit``).

Commands:

- ``share-report CSV [--null-value V]``: poisonous/edible shares of a
  specimen CSV (header, inferred types).
- ``describe-calls CSV``: count, mean, sample deviation, minimum and
  maximum of every column of a ';'-separated bank call file.
- ``stage-shards TABLE_DIR OUT [--shards N]``: write the specimen table as
  N Parquet shards with identifier-safe names.
- ``live-shares SHARDS CHECKPOINT [--every T] [--once]``: keep the shares
  current while shards arrive; runs until stopped, or drains once.
- ``live-attribute-shares SHARDS CHECKPOINT [--every T] [--once]``: the class
  shares of every attribute value, kept current the same way.
- ``live-count FEED CHECKPOINT [--every T] [--once]``: running count of
  tweets with a follower count over JSON-lines files.
- ``land-feed FEED TABLE CHECKPOINT [--every T] [--once]``: land the tweet
  feed in a Parquet table, exactly once per file.
- ``run MODULE.JOB DATA_DIR [--out PATH]``: run any job of
  :mod:`tabflow.plans` over the tables in DATA_DIR; prints the result or
  writes it as Parquet to PATH.

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are set by ``spark-submit`` or the
Spark defaults; stream checkpoints belong on the shared filesystem.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession


def _stream(query, once: bool) -> None:
    from tabflow.streaming import drain

    if once:
        drain(query)
    else:
        query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tabflow")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("share-report")
    p.add_argument("csv")
    p.add_argument("--null-value", default=None)

    p = sub.add_parser("describe-calls")
    p.add_argument("csv")

    p = sub.add_parser("stage-shards")
    p.add_argument("table_dir")
    p.add_argument("out")
    p.add_argument("--shards", type=int, default=8)

    for name in ("live-shares", "live-attribute-shares", "live-count"):
        p = sub.add_parser(name)
        p.add_argument("source")
        p.add_argument("checkpoint")
        p.add_argument("--every", default="3 seconds")
        p.add_argument("--once", action="store_true")

    p = sub.add_parser("land-feed")
    p.add_argument("source")
    p.add_argument("table")
    p.add_argument("checkpoint")
    p.add_argument("--every", default="3 seconds")
    p.add_argument("--once", action="store_true")

    p = sub.add_parser("run")
    p.add_argument("job", help="module.function of tabflow.plans, e.g. housing.housing_describe")
    p.add_argument("data_dir")
    p.add_argument("--out", default=None)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tabflow {args.command}").getOrCreate()

    from tabflow.plans import bank, mushrooms, tweets
    from tabflow.sources import read_table

    if args.command == "share-report":
        mushrooms.share_report_from_csv(spark, args.csv, args.null_value).show(truncate=False)
    elif args.command == "describe-calls":
        bank.describe_calls(bank.read_call_file(spark, args.csv)).show(50, truncate=False)
    elif args.command == "stage-shards":
        staged = mushrooms.stage_shards(read_table(spark, args.table_dir, mushrooms.TABLE),
                                        args.out, args.shards)
        print(f"staged {staged.count()} rows in {args.out}")
    elif args.command == "live-shares":
        _stream(mushrooms.live_shares(spark, args.source, args.checkpoint, every=args.every,
                                      available_now=args.once), args.once)
    elif args.command == "live-attribute-shares":
        _stream(mushrooms.live_attribute_shares(spark, args.source, args.checkpoint,
                                                every=args.every, available_now=args.once),
                args.once)
    elif args.command == "live-count":
        _stream(tweets.live_count(spark, args.source, args.checkpoint, every=args.every,
                                  available_now=args.once), args.once)
    elif args.command == "land-feed":
        _stream(tweets.land_feed(spark, args.source, args.table, args.checkpoint,
                                 every=args.every, available_now=args.once), args.once)
    elif args.command == "run":
        module, _, func = args.job.partition(".")
        job = getattr(importlib.import_module(f"tabflow.plans.{module}"), func)
        result = job(spark, args.data_dir)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
