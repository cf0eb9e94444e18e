"""One refresh of staging, reference masters and mart in a warehouse folder, with its run records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import reference, sales_order, staging
from strata.session import new_workspace
from strata.sources.runlog import COUNTERS, RunLog

#: Jobs in the order in which they run. Each records its own run and overwrites its own tables.
JOBS = [staging.refresh_staged_people, reference.load_source_history, reference.load_company_history, reference.load_region_history,
        sales_order.refresh_customer_dimension, sales_order.refresh_order_fact]


def record_load_runs(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run all jobs once and return the warehouse's run log: each run's status and counts."""
    root = warehouse or new_workspace(spark, "refresh")
    for job in JOBS:
        job(spark, tables_dir, root)
    return RunLog(spark, f"{root}/audit").runs().select(
        "process_batch_key", "process_uid", "channel_uid", "status", "completed_ind", *COUNTERS)
