"""The command-line jobs run in-process on the session of the tests."""

from __future__ import annotations

import os

from tabflow.__main__ import main
from tabflow.sources import write_csv


def test_run_writes_a_job_result(spark, sf001, scratch):
    out = os.path.join(scratch, "balance")
    assert main(["run", "bank.bank_class_balance", sf001, "--out", out]) == 0
    got = {r.y: r.n for r in spark.read.parquet(out).collect()}
    want = {r.y: r.n for r in spark.read.parquet(f"{sf001}/bank_calls.parquet")
            .groupBy("y").count().withColumnRenamed("count", "n").collect()}
    assert got == want


def test_share_report_reads_a_csv(spark, sf001, scratch, capsys):
    path = write_csv(spark.read.parquet(f"{sf001}/mushrooms.parquet"), os.path.join(scratch, "m"))
    assert main(["share-report", path]) == 0
    assert "pct_p" in capsys.readouterr().out


def test_describe_calls_reads_a_semicolon_file(spark, sf001, scratch, capsys):
    calls = spark.read.parquet(f"{sf001}/bank_calls.parquet")
    path = write_csv(calls, os.path.join(scratch, "calls"), sep=";")
    assert main(["describe-calls", path]) == 0
    out = capsys.readouterr().out
    assert "stddev" in out and "euribor3m" in out


def test_stage_then_drain_live_shares(spark, sf001, scratch):
    shards = os.path.join(scratch, "shards")
    ckpt = os.path.join(scratch, "ckpt")
    assert main(["stage-shards", sf001, shards]) == 0
    # The console sink prints from the JVM; the drained checkpoint shows the batch ran.
    assert main(["live-shares", f"{shards}/*.parquet", ckpt, "--once"]) == 0
    assert os.listdir(os.path.join(ckpt, "commits"))
