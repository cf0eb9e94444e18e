"""Tables that take many batches, and the run log."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import functions as F
from strata.sources.runlog import RunLog
from strata.sources.sinks import replace_batches


def batches(spark, first, last, value):
    return spark.range(first, last).select(F.col("id").alias("process_batch_key"), F.lit(value).alias("value"))


def test_many_batches_share_files_and_a_retry_replaces_its_own(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/table"
    replace_batches(batches(spark, 0, 300, "first").unionByName(spark.createDataFrame([(None, "first")], "process_batch_key long, value string")), path)
    assert len(glob.glob(f"{path}/**/*.parquet", recursive=True)) < 20
    stored = replace_batches(batches(spark, 290, 310, "again"), path)
    expected = [(None, "first"), *((key, "first") for key in range(290)), *((key, "again") for key in range(290, 310))]
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(expected, key=str)


def test_a_backfill_of_many_runs_writes_few_files(spark):
    log = RunLog(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    run = log.register(5, "load.things")
    log.record_runs(batches(spark, 0, 300, "load.things").select(
        "process_batch_key", F.col("value").alias("process_uid"), F.lit("Primary").alias("channel_uid"), F.lit("Started").alias("status")))
    log.conclude(run, True, source_record_ct=7)
    runs = {row.process_batch_key: (row.status, row.source_record_ct) for row in log.runs().collect()}
    assert log.runs().count() == len(runs) == 300 and runs[5] == ("Completed", 7) and runs[6] == ("Started", None)
    assert len(glob.glob(f"{log.path}/**/*.parquet", recursive=True)) < 20
