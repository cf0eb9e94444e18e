"""Late batches, damaged history, region deletes and rounding, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import customer, staging, temporal
from strata.sources.runlog import RunLog


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def changed_copy(spark, source: str, changes: dict) -> str:
    """A folder with the tables of ``source``, some of them changed."""
    target = folder()
    for name in os.listdir(source):
        table = name.removesuffix(".parquet")
        if table in changes:
            changes[table](spark.read.parquet(os.path.join(source, name))).write.parquet(os.path.join(target, name))
        else:
            os.symlink(os.path.join(source, name), os.path.join(target, name))
    return target


def test_values_are_rounded_once(spark, tiny_dir):
    order = spark.read.parquet(f"{tiny_dir}/order_line_log.parquet").first().order_id
    one = lambda lines: lines.where(F.col("order_id") == order).limit(1).withColumn("quantity", F.lit(1)).withColumn("unit_price", F.lit("1.00").cast("decimal(18,2)"))
    rate = [("USD", "EUR", dt.date(2013, 7, 1), None, decimal.Decimal("0.004999999600"))]
    tables = changed_copy(spark, tiny_dir, {"order_line_log": one, "exchange_rates": lambda rates: spark.createDataFrame(rate, rates.schema)})
    row = temporal.order_value_in_currency(spark, tables).where(F.col("order_id") == order).first()
    assert (row.value_usd, row.value_eur) == (decimal.Decimal("1.00"), decimal.Decimal("0.00"))


def test_processes_may_share_a_batch_key(spark):
    log = RunLog(spark, folder())
    for process in ("extract.made_up", "load.made_up"):
        log.conclude(log.register(7, process), True)
    assert sorted(r.process_uid for r in log.runs().collect()) == ["extract.made_up", "load.made_up"]


def test_each_refresh_records_its_run_and_keeps_one_table(spark, tiny_dir):
    warehouse = folder()
    for _ in range(2):
        staging.refresh_staged_people(spark, tiny_dir, warehouse)
    people = spark.read.parquet(f"{tiny_dir}/people.parquet").count()
    assert spark.read.parquet(f"{warehouse}/people").count() == people
    runs = RunLog(spark, f"{warehouse}/audit").runs().orderBy("process_batch_key").collect()
    assert [(r.status, r.source_record_ct, r.inserted_record_ct, r.deleted_record_ct) for r in runs] == [("Completed", people, people, 0)] * 2
    assert runs[1].process_batch_key == runs[0].process_batch_key + 1


@pytest.mark.parametrize("module, load, step", [(customer, customer.load_customer_history, "settle_ranges")])
def test_a_failing_backfill_writes_no_history_and_fails_its_runs(spark, tiny_dir, monkeypatch, module, load, step):
    root = folder()

    def fail(*args):
        raise ValueError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(ValueError):
        patch.setattr(module, step, fail)
        load(spark, tiny_dir, root)
    log = RunLog(spark, f"{root}/audit")
    assert not os.path.exists(f"{root}/history") and {row.status for row in log.runs().collect()} == {"Failed"}
    assert "stopped for the test" in spark.read.parquet(log.errors_path).first().error_message
    written = {row.version_batch_key: row["count"] for row in load(spark, tiny_dir, root).groupBy("version_batch_key").count().collect()}
    for run in log.runs().collect():
        assert run.status.startswith("Completed")
        assert run.inserted_record_ct + run.updated_record_ct + run.deleted_record_ct == written.get(run.process_batch_key, 0)
