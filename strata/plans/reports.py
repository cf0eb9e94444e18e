"""Reports over orders, customers and fiscal periods: revenue by master customer, credit exposure and order backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.fiscal import fiscal_period_bounds
from strata.operators.linking import chain_ends
from strata.operators.sequence import running_counts
from strata.plans.calendar import order_revenue
from strata.plans.customer import customer_latest_view
from strata.plans.staging import staged_order_columns
from strata.plans.temporal import order_totals, resolve_bill_to_master
from strata.session import new_table_path
from strata.sources.sinks import full_refresh
from strata.sources.tables import read_table


def ranks(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add to each row 1 plus the number of its group's rows with a greater value.

    Equal values are counted together first, and counted on across tasks, so a group may be of any size.
    """
    sizes = df.groupBy(group, value).agg(F.count("*").alias("_size"))
    counted = running_counts(sizes, [F.col(group), F.col(value).desc()], {"_up_to": F.col("_size")})
    before = counted.groupBy(group).agg(F.min(F.col("_up_to") - F.col("_size")).alias("_before"))
    placed = counted.join(before, group).select(group, value, (1 + F.col("_up_to") - F.col("_size") - F.col("_before")).alias(name))
    return df.join(placed, [group, value])


def master_customer_revenue_by_fiscal_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each master customer and fiscal year, its change on the year before and its rank in the year.

    Customers that bill elsewhere count for the customer that they bill to.
    """
    masters = resolve_bill_to_master(spark, tables_dir).select("order_id", "master_customer_uid")
    totals = order_revenue(spark, tables_dir).join(masters, "order_id").groupBy("master_customer_uid", "fiscal_year").agg(
        F.count("*").alias("order_ct"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    years = Window.partitionBy("master_customer_uid").orderBy("fiscal_year").rangeBetween(-1, -1)
    # Stored, as ranking reads the totals twice.
    compared = full_refresh(totals.withColumn("prior_revenue", F.max("revenue").over(years)), new_table_path(spark, "master_revenue"))
    compared = ranks(compared, "fiscal_year", "revenue", "revenue_rank")
    names = customer_latest_view(spark, tables_dir).select(F.col("customer_uid").alias("master_customer_uid"), "entity_key", "customer_legal_name")
    # Fewer whole digits leave the quotient enough decimals to be rounded once.
    change, prior = (c.cast("decimal(20,2)") for c in (F.col("revenue") - F.col("prior_revenue"), F.col("prior_revenue")))
    return compared.join(names, "master_customer_uid", "left").select(
        "master_customer_uid", "fiscal_year", F.coalesce("entity_key", F.lit(0)).alias("customer_key"), "customer_legal_name", "order_ct", "revenue",
        "prior_revenue", F.round(F.try_divide(change, prior), 4).cast("decimal(38,4)").alias("change_ratio"), "revenue_rank")


def billing_group_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each paying customer owes for open orders against its credit limit, from the newest customer snapshot.

    A customer pays for itself and for all that bill to it, directly or through others; of customers that bill to
    each other in a circle, the smallest id pays.
    """
    snapshots = read_table(spark, tables_dir, "customer_snapshots")
    newest = snapshots.agg(F.max("process_batch_key")).first()[0]
    customers = snapshots.where(F.col("process_batch_key") == F.lit(newest)).groupBy("customer_id").agg(
        F.min("bill_to_customer_id").alias("bill_to"), F.max("credit_limit").alias("credit_limit"))
    payers = chain_ends(customers, "customer_id", "bill_to")
    orders = staged_order_columns(spark, tables_dir, "customer_id", "picking_completed_when").where("picking_completed_when is null")
    owed = orders.join(order_totals(spark, tables_dir), "order_id", "left").groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("value_usd").alias("value"))
    # Customers with open orders that no snapshot lists pay for themselves.
    held = customers.select("customer_id", F.lit(1).alias("listed"), "credit_limit").join(owed, "customer_id", "full")
    held = held.join(payers, held.customer_id == payers.member, "left").withColumn("payer", F.coalesce("end", "customer_id"))
    value = F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,2)")
    groups = held.groupBy("payer").agg(F.count("listed").alias("customer_ct"), F.coalesce(F.sum("orders"), F.lit(0)).alias("open_order_ct"), value.alias("open_value"))
    limits = customers.select(F.col("customer_id").alias("payer"), F.col("credit_limit").cast("decimal(18,2)").alias("credit_limit"))
    return groups.join(limits, "payer", "left").select(
        F.col("payer").cast("long").alias("payer_customer_id"), "customer_ct", "open_order_ct", "open_value", "credit_limit",
        (F.col("credit_limit") - F.col("open_value")).cast("decimal(38,2)").alias("available_credit"))


def order_backlog_by_fiscal_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders received, picked and still open at the end of each fiscal period, with the open orders' value and delay.

    Orders are first reduced to what changes on each day. Sums of these changes up to a period's end give its
    backlog, so an order that stays open for years is still counted once.
    """
    periods = fiscal_period_bounds(read_table(spark, tables_dir, "fiscal_periods")).where("end_date is not null").select(
        "fiscal_year", "fiscal_period_of_year", "begin_date", "end_date")
    orders = staged_order_columns(spark, tables_dir, "order_date", "expected_delivery_date", "picking_completed_when").join(
        order_totals(spark, tables_dir), "order_id", "left")
    picked = F.when(F.col("picking_completed_when").isNotNull(), F.greatest("order_date", F.to_date("picking_completed_when")))
    orders = orders.select("order_date", picked.alias("picked"), F.greatest("order_date", "expected_delivery_date").alias("due"),
                           F.coalesce("value_usd", F.lit(0)).alias("value"))
    late = (F.col("picked").isNull() | (F.col("due") < F.col("picked"))).cast("long")
    change = lambda day, received, picked, value, overdue: F.struct(
        F.col(day).alias("day"), F.lit(received).alias("received"), F.lit(picked).alias("picked"), value.cast("decimal(38,2)").alias("value"), overdue.alias("overdue"))
    changes = orders.select(F.inline(F.array(
        change("order_date", 1, 0, F.col("value"), F.lit(0).cast("long")), change("due", 0, 0, F.lit(0), late), change("picked", 0, 1, -F.col("value"), -late))))
    sums = ["received", "picked", "value", "overdue"]
    days = changes.where("day is not null").groupBy("day").agg(*[F.sum(c).alias(c) for c in sums])

    # One row for each day from here on: periods ask for the sums up to the day before they begin and up to their end.
    asked = periods.select("fiscal_year", "fiscal_period_of_year", "end_date", F.explode(F.array(F.date_sub("begin_date", 1), "end_date")).alias("day")).distinct()
    so_far = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    totals = days.unionByName(asked.select("day"), allowMissingColumns=True).select("day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in sums]).distinct()
    ends = totals.join(asked, "day").groupBy("fiscal_year", "fiscal_period_of_year", "end_date").agg(
        *[F.max_by(c, "day").alias(c) for c in sums], *[F.min_by(c, "day").alias(f"{c}_before") for c in ("received", "picked")])

    # A day's orders are in the backlog until the last of them is picked; days meet the periods' ends month by month.
    horizon = periods.agg(F.max("end_date")).first()[0]
    lasting = orders.groupBy("order_date").agg(F.max(F.coalesce("picked", F.date_add(F.lit(horizon), 1))).alias("until")).where(
        (F.col("until") > F.col("order_date")) & (F.col("order_date") <= F.lit(horizon)))
    months = F.sequence(F.trunc("order_date", "month"), F.trunc(F.least("until", F.lit(horizon)), "month"), F.expr("interval 1 month"))
    oldest = lasting.withColumn("month", F.explode(months)).join(
        periods.select("end_date", F.trunc("end_date", "month").alias("month")).distinct(), "month").where(
        "order_date <= end_date and end_date < until").groupBy("end_date").agg(F.min("order_date").alias("oldest_order_date"))
    return ends.join(oldest, "end_date", "left").select(
        "fiscal_year", "fiscal_period_of_year", "end_date", (F.col("received") - F.col("received_before")).alias("received_ct"),
        (F.col("picked") - F.col("picked_before")).alias("picked_ct"), (F.col("received") - F.col("picked")).alias("open_ct"),
        F.col("value").cast("decimal(38,2)").alias("open_value"), F.col("overdue").alias("overdue_ct"), "oldest_order_date")
