"""Order-level reads against history and reference data: the customer version valid when an
order was edited, bill-to master resolution, currency conversion and legacy fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.keys import legacy_fingerprint, qualify
from strata.operators import temporal
from strata.plans import customer
from strata.plans.rates import close_rates
from strata.plans.staging import staged_order_columns, staged_order_line_view
from strata.sources.tables import read_table


def orders_with_customer_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the customer version valid (by load time) at its last edit."""
    orders = staged_order_columns(spark, tables_dir, "customer_id", "last_edited_when").select(
        "order_id", qualify("customer_id", "WWI").alias("customer_uid"), "last_edited_when")
    settled = customer.settled_customers(spark, tables_dir).select(
        "customer_uid", "version_key", "entity_key", "customer_legal_name", "source_delete_ind", "version_dtm",
        "end_version_dtmx")
    joined = temporal.join_as_of(orders, settled, "customer_uid", "customer_uid", "last_edited_when", axis="load")
    return joined.select(
        "order_id", "customer_uid",
        F.col("v_version_key").alias("customer_version_key"),
        F.col("v_entity_key").alias("customer_entity_key"),
        F.col("v_customer_legal_name").alias("customer_legal_name"),
        F.col("v_source_delete_ind").alias("customer_deleted"),
    )


def bill_to_xref(snapshot: DataFrame, source: str = "WWI") -> DataFrame:
    """Customer uid to bill-to master uid, for customers billed elsewhere (smallest bill-to
    listed per customer)."""
    per_customer = snapshot.groupBy("customer_id").agg(F.min("bill_to_customer_id").alias("bill_to"))
    return per_customer.filter(F.col("bill_to") != F.col("customer_id")).select(
        qualify("customer_id", source).alias("customer_uid"), qualify("bill_to", source).alias("master_customer_uid"))


def resolve_bill_to_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's customer uid and its bill-to master's uid (one level; itself if none),
    from the newest customer snapshot."""
    snaps = read_table(spark, tables_dir, "customer_snapshots")
    newest = snaps.agg(F.max("process_batch_key")).first()[0]
    xref = bill_to_xref(snaps.filter(F.col("process_batch_key") == F.lit(newest)))
    orders = staged_order_columns(spark, tables_dir, "customer_id").select("order_id", qualify("customer_id", "WWI").alias("customer_uid"))
    return temporal.resolve_master(orders, xref, "customer_uid", "master_customer_uid", "master_customer_uid").select(
        "order_id", "customer_uid", "master_customer_uid")


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``value_usd`` of every order that has a line with a price."""
    lines = staged_order_line_view(spark, tables_dir).filter(F.col("unit_price").isNotNull())
    return lines.groupBy("order_id").agg(
        F.sum(F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(38,2)").alias("value_usd"))


def order_value_in_currency(spark: SparkSession, tables_dir: str, base: str = "USD", target: str = "EUR") -> DataFrame:
    """Each order's line value in ``base`` and converted at the ``base -> target`` rate in
    force on its order date. Lines are summed per order before meeting the orders. The value's
    17 digits leave the product all its decimals, so it is rounded once."""
    orders = staged_order_columns(spark, tables_dir, "order_date")
    horizon = orders.agg(F.max("order_date")).first()[0]
    valued = orders.join(order_totals(spark, tables_dir), "order_id", "left")
    rates = close_rates(read_table(spark, tables_dir, "exchange_rates"))
    converted = temporal.convert_currency(valued, rates, "order_date", base, target, horizon, "eur_rate")
    return converted.select(
        "order_id", "order_date", "value_usd", F.col("eur_rate").cast("decimal(20,12)").alias("eur_rate"),
        F.round(F.col("value_usd").cast("decimal(17,2)") * F.col("eur_rate").cast("decimal(20,12)"), 2).cast("decimal(38,2)").alias("value_eur"),
    )


def customer_row_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy change fingerprint of every staged customer row."""
    snaps = read_table(spark, tables_dir, "customer_snapshots")
    fp = legacy_fingerprint("customer_name", "phone_number", "website_url", "delivery_address_line2")
    return snaps.select("process_batch_key", "customer_id", fp.alias("fingerprint")).distinct()
