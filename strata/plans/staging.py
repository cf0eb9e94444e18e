"""Staging jobs: newest-row views of the change logs, the incremental filter, late rows,
conformance of staged rows, and the full refresh of staged people."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.versioning import latest_by_key
from strata.session import new_table_path, new_workspace
from strata.sources.conform import Declared, conform, parse_text
from strata.sources.extract import edited_since
from strata.sources.runlog import RunLog
from strata.sources.sinks import counted_refresh, replace_batches
from strata.sources.tables import read_table

def newest_first() -> list:
    """Sort order of a log's rows, newest first: edit time, then batch."""
    return [F.col("last_edited_when").desc(), F.col("process_batch_key").desc()]


def staged_view(log: DataFrame, key: str) -> DataFrame:
    """Newest logged row per key: greatest edit time, then greatest batch. Rows still tied
    are told apart by their other columns (greatest first, NULL last), so the pick is stable."""
    rest = [F.col(c).desc_nulls_last() for c in log.columns if c not in (key, "last_edited_when", "process_batch_key")]
    return latest_by_key(log, [key], newest_first() + rest)


def staged_order_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest logged row of every order."""
    return staged_view(read_table(spark, tables_dir, "order_log"), "order_id")


def staged_order_columns(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """``order_id`` and the named columns of every order's newest logged row. Only these and the
    columns that tell the newest row are read; rows still tied are told apart by ``columns``."""
    log = read_table(spark, tables_dir, "order_log")
    needed = dict.fromkeys(["order_id", "last_edited_when", "process_batch_key", *columns])
    return staged_view(log.select(*needed), "order_id").select("order_id", *columns)


def staged_order_line_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest logged row of every order line."""
    return staged_view(read_table(spark, tables_dir, "order_line_log"), "order_line_id")


def orders_edited_since(spark: SparkSession, tables_dir: str, since=dt.datetime(2017, 6, 30)) -> DataFrame:
    """Logged order rows edited after ``since`` minus the one-day lookback."""
    return edited_since(read_table(spark, tables_dir, "order_log"), "last_edited_when", since)


def late_rows(log: DataFrame, key: str, batch_col: str = "process_batch_key", ts_col: str = "last_edited_when",
              out_col: str = "newest_earlier_edit") -> DataFrame:
    """Rows that arrived after a newer edit of the same key had been delivered in an earlier batch.

    ``out_col`` is the greatest edit time among the key's rows in smaller batches: a running
    max over a range frame of strictly smaller batch keys, in one window per key.
    """
    w = Window.partitionBy(key).orderBy(F.col(batch_col)).rangeBetween(Window.unboundedPreceding, -1)
    batch = F.col(batch_col)
    earlier = F.when(batch.isNotNull(), F.max(F.when(batch.isNotNull(), F.col(ts_col))).over(w))
    return log.withColumn(out_col, earlier).filter(F.col(out_col) > F.col(ts_col))


def out_of_order_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows delivered after a newer edit of the same order."""
    return late_rows(read_table(spark, tables_dir, "order_log"), "order_id")


#: Declared rules of staged order lines: required columns and maximum lengths in characters.
ORDER_LINE_REQUIRED = [
    "order_line_id", "order_id", "stock_item_id", "description", "package_type_id", "quantity",
    "tax_rate", "picked_quantity", "last_edited_by", "last_edited_when",
]
ORDER_LINE_LENGTHS = {"description": 100}

#: Declared rules of staged customers.
CUSTOMER_REQUIRED = [
    "customer_id", "customer_name", "bill_to_customer_id", "customer_category_id", "primary_contact_person_id",
    "delivery_method_id", "delivery_city_id", "account_opened_date", "standard_discount_percentage",
    "is_statement_sent", "is_on_credit_hold", "payment_days", "phone_number", "website_url",
    "delivery_address_line1", "delivery_postal_code", "last_edited_by", "valid_from", "valid_to",
    "process_batch_key",
]
CUSTOMER_LENGTHS = {
    "customer_name": 100, "phone_number": 20, "website_url": 256, "delivery_address_line1": 60,
    "delivery_address_line2": 60, "delivery_postal_code": 10,
}


def write_conformed(checked: DataFrame, path: str, batch_col: str = "process_batch_key") -> DataFrame:
    """Write conformed rows once, split by outcome: ``valid=true`` holds the staged rows, ``valid=false``
    the quarantine with reasons. A retried batch replaces only itself. Returns every row as stored."""
    return replace_batches(checked, path, batch_col, split_by=("valid",))


def conform_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged order line with ``valid`` and its sorted rule violations; valid rows are
    written onward and rejected ones to a quarantine table."""
    lines = read_table(spark, tables_dir, "order_line_log")
    checked = conform(lines, ORDER_LINE_REQUIRED, ORDER_LINE_LENGTHS)
    return write_conformed(checked, new_table_path(spark, "order_lines"))


#: Declared types of order lines that arrive as text.
TEXT_LINE_TYPES = {
    "quantity": Declared("int", required=True), "unit_price": Declared("decimal(18,2)"), "last_edited_when": Declared("timestamp_ntz", required=True),
}


def conform_text_lines(lines: DataFrame, path: str) -> DataFrame:
    """Take in order lines delivered as text: valid rows are written onward with typed values, the others
    to quarantine with their reasons and original text. Returns every row without the texts."""
    return write_conformed(parse_text(lines, TEXT_LINE_TYPES), path).drop("original")


def stage_customer_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform each staged customer snapshot: one row per distinct row with ``valid`` and its
    reasons (required, length, duplicate_grain). Valid rows go to the staged table, one
    partition per batch, rejected rows to a quarantine table."""
    # Clustered once on the grain: dropping identical copies and the per-grain copy count
    # both reuse this partitioning.
    snaps = read_table(spark, tables_dir, "customer_snapshots").repartition("process_batch_key", "customer_id").distinct()
    checked = conform(snaps, CUSTOMER_REQUIRED, CUSTOMER_LENGTHS, grain=["process_batch_key", "customer_id"])
    return write_conformed(checked, new_table_path(spark, "customer_snapshots"))


def refresh_staged_people(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the staged people table with the delivered copy, stamped with the batch key of the latest
    people extract. The table lies in ``warehouse``, whose run log gets a run with the rows written."""
    root, runs = warehouse or new_workspace(spark, "staging"), read_table(spark, tables_dir, "process_runs")
    with RunLog(spark, f"{root}/audit").recorded("extract.people", runs) as counts:
        batch = runs.filter(F.col("process_uid") == "extract.people").agg(F.max("process_batch_key")).first()[0]
        stamped = read_table(spark, tables_dir, "people").withColumn("process_batch_key", F.lit(batch).cast("bigint"))
        return counted_refresh(stamped, f"{root}/people", counts)
