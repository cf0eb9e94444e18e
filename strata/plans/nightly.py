"""The nightly warehouse cycle: stage, load and settle history, rebuild calendars and the
mart, close rate ranges and run the nightly quality rules.

Every step writes its table under the cycle's workspace and then records its completion in a
step log. Re-running the cycle with the same workspace skips completed steps, so a cycle that
failed part-way resumes at the failed step; steps overwrite their own table, so a step that
failed after writing simply writes again.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.versioning import current_view, latest_view, settle
from strata.plans import calendar, customer, quality, rates, reference, sales_order, staging
from strata.session import new_workspace
from strata.sources.tables import read_table, table_exists

STEP_SCHEMA = "step string, step_no int, status string, row_ct long, started_dtm timestamp_ntz, finished_dtm timestamp_ntz"


def _steps(spark: SparkSession, tables_dir: str, root: str, warehouse: str | None = None):
    """(name, builder) pairs in run order; builders may read tables earlier steps wrote.

    Version histories live in ``warehouse`` and persist across cycles: a cycle adds only the
    versions of newer batches (the history steps' own tables hold that night's additions).
    """
    warehouse = warehouse or f"{root}/warehouse"

    def stored(name):
        return spark.read.parquet(f"{root}/{name}")

    def kept(name):
        return spark.read.parquet(f"{warehouse}/{name}")

    def conform_customers():
        snaps = read_table(spark, tables_dir, "customer_snapshots").repartition(
            "process_batch_key", "customer_id").distinct()
        return staging.conform(snaps, staging.CUSTOMER_REQUIRED, staging.CUSTOMER_LENGTHS,
                               grain=["process_batch_key", "customer_id"])

    def people():
        batch = read_table(spark, tables_dir, "process_runs").filter(F.col("process_uid") == "extract.people") \
            .agg(F.max("process_batch_key")).first()[0]
        return read_table(spark, tables_dir, "people").withColumn("process_batch_key", F.lit(batch).cast("bigint"))

    def mart_key():
        return F.lit(sales_order.mart_batch_key(spark, tables_dir)).cast("bigint").alias("process_batch_key")

    return [
        ("staged_customer_snapshots", conform_customers),
        ("staged_people", people),
        ("customer_history", lambda: customer.load_new_snapshots(spark, tables_dir, f"{warehouse}/customer_history")),
        ("customer_settlement", lambda: settle(kept("customer_history"), customer.CUSTOMER.grain)),
        ("sales_order_history", lambda: sales_order.keep_order_history(spark, tables_dir,
                                                                       f"{warehouse}/sales_order_history")),
        ("sales_order_settlement", lambda: settle(kept("sales_order_history").select(*sales_order.HISTORY_COLUMNS),
                                                  sales_order.SALES_ORDER.grain)),
        ("company_history", lambda: reference.company_history(spark, tables_dir)),
        ("region_history", lambda: reference.region_history(spark, tables_dir)),
        ("source_history", lambda: reference.source_history(spark, tables_dir)),
        ("calendar", lambda: calendar.calendar_table(spark, tables_dir)),
        ("fiscal_calendar", lambda: calendar.fiscal_table(spark, tables_dir)),
        ("exchange_rates", lambda: rates.close_rates(read_table(spark, tables_dir, "exchange_rates"))),
        ("customer_dimension", lambda: sales_order.customer_dimension(
            latest_view(stored("customer_settlement")), current_view(stored("sales_order_settlement"))).select("*", mart_key())),
        ("sales_order_fact", lambda: sales_order.order_fact(
            current_view(stored("sales_order_settlement")), latest_view(stored("customer_settlement"))).select("*", mart_key())),
        ("quality_results", lambda: quality.run_quality_checks(
            spark, tables_dir, tag="nightly", batch_key=sales_order.mart_batch_key(spark, tables_dir),
            histories={"customer": stored("customer_settlement"), "sales_order": stored("sales_order_settlement")})),
    ]


def completed_steps(spark: SparkSession, root: str) -> set:
    if not table_exists(spark, f"{root}/_steps"):
        return set()
    log = spark.read.schema(STEP_SCHEMA).parquet(f"{root}/_steps")
    return {r[0] for r in log.filter(F.col("status") == "Completed").select("step").collect()}


#: Steps that may run together: each wave needs only tables of earlier waves.
WAVES = [
    {"staged_customer_snapshots", "staged_people", "customer_history", "sales_order_history", "company_history",
     "region_history", "source_history", "calendar", "fiscal_calendar", "exchange_rates"},
    {"customer_settlement", "sales_order_settlement"},
    {"customer_dimension", "sales_order_fact", "quality_results"},
]


def run_cycle(spark: SparkSession, tables_dir: str, workspace: str, only=None, parallel: int = 4,
              warehouse: str | None = None) -> DataFrame:
    """Run (or resume) the cycle in ``workspace``; ``only`` limits it to the steps named.

    Steps of one wave are submitted together from a few driver threads, so the cluster runs
    their jobs side by side as the package controllers ran sibling tasks; each step writes its
    own table and then its own entry of the step log.
    """
    done = completed_steps(spark, workspace)
    steps = {name: (no, build) for no, (name, build) in
             enumerate(_steps(spark, tables_dir, workspace, warehouse), start=1)}

    def run(name):
        no, build = steps[name]
        started = dt.datetime.now()
        build().write.mode("overwrite").parquet(f"{workspace}/{name}")
        rows = spark.read.parquet(f"{workspace}/{name}").count()
        entry = spark.createDataFrame([(name, no, "Completed", rows, started, dt.datetime.now())], STEP_SCHEMA)
        entry.drop("step").write.mode("overwrite").parquet(f"{workspace}/_steps/step={name}")

    for wave in WAVES:
        todo = sorted(n for n in wave if n not in done and (only is None or n in only))
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            for future in [pool.submit(run, n) for n in todo]:
                future.result()
    return spark.read.schema(STEP_SCHEMA).parquet(f"{workspace}/_steps").select(
        "step_no", "step", "status", "row_ct", "started_dtm", "finished_dtm")


def nightly_warehouse_cycle(spark: SparkSession, tables_dir: str, workspace: str | None = None,
                            warehouse: str | None = None) -> DataFrame:
    """Run the whole nightly cycle and return its step log (one row per step). Histories in
    ``warehouse`` are extended with newer batches only; a new warehouse is backfilled."""
    return run_cycle(spark, tables_dir, workspace or new_workspace(spark, "nightly"), warehouse=warehouse)
