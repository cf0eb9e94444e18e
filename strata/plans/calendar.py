"""Calendar jobs: the Gregorian and fiscal calendar dimensions and the reports that place
orders on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.keys import date_key
from strata.operators import calendars as cal
from strata.operators import fiscal
from strata.plans.staging import staged_order_columns, staged_order_line_view
from strata.session import new_table_path
from strata.sources.sinks import full_refresh
from strata.sources.tables import read_table

AS_OF = dt.date(2016, 7, 4)
#: The mart calendar's first and last year, whichever holidays are seeded.
BEGIN_YEAR, END_YEAR = 2013, 2018


def _holidays(spark, tables_dir):
    return read_table(spark, tables_dir, "holidays")


def seed_years(spark: SparkSession, tables_dir: str, begin_year=None, end_year=None) -> tuple[int, int]:
    """The calendar's whole years: as given, else the years the holiday seed covers (the
    calendar spans exactly the years whose workdays are known)."""
    if begin_year is not None and end_year is not None:
        return begin_year, end_year
    span = _holidays(spark, tables_dir).agg(F.min("holiday_date"), F.max("holiday_date")).first()
    return (begin_year or span[0].year), (end_year or span[1].year)


def calendar_days(spark: SparkSession, tables_dir: str, begin_year=None, end_year=None) -> DataFrame:
    """Day rows with keys and positions for whole years."""
    begin_year, end_year = seed_years(spark, tables_dir, begin_year, end_year)
    return cal.calendar_days(spark, begin_year, end_year)


def calendar_workdays(spark: SparkSession, tables_dir: str, begin_year=BEGIN_YEAR, end_year=END_YEAR) -> DataFrame:
    """Weekday, holiday and workday flags per day from the holiday seed."""
    begin_year, end_year = seed_years(spark, tables_dir, begin_year, end_year)
    days = cal.calendar_days(spark, begin_year, end_year)
    return cal.flag_workdays(days, _holidays(spark, tables_dir)).select("date_key", "weekday_ind", "holiday_ind", "workday_ind")


def calendar_rollups(spark: SparkSession, tables_dir: str, begin_year=BEGIN_YEAR, end_year=END_YEAR) -> DataFrame:
    """Bounds and day/weekday/workday counts of each day's week, month, quarter and year."""
    begin_year, end_year = seed_years(spark, tables_dir, begin_year, end_year)
    return cal.calendar_rollups(spark, begin_year, end_year, _holidays(spark, tables_dir))


def calendar_labels(spark: SparkSession, tables_dir: str, begin_year=None, end_year=None) -> DataFrame:
    """Display strings per day."""
    begin_year, end_year = seed_years(spark, tables_dir, begin_year, end_year)
    return cal.calendar_labels(cal.calendar_days(spark, begin_year, end_year))


def calendar_sentinels(spark: SparkSession, tables_dir: str, begin_year=None, end_year=None) -> DataFrame:
    """Day rows plus the Unknown and Indefinite members."""
    begin_year, end_year = seed_years(spark, tables_dir, begin_year, end_year)
    return cal.calendar_sentinels(spark, cal.calendar_days(spark, begin_year, end_year))


def calendar_index(spark: SparkSession, tables_dir: str, as_of=AS_OF, begin_year=None,
                   end_year=None) -> DataFrame:
    """Distance of each day's periods from those holding ``as_of``."""
    begin_year, end_year = seed_years(spark, tables_dir, begin_year, end_year)
    return cal.calendar_index(cal.calendar_days(spark, begin_year, end_year), as_of)


def calendar_table(spark: SparkSession, tables_dir: str, as_of=AS_OF, begin_year=BEGIN_YEAR, end_year=END_YEAR) -> DataFrame:
    """The mart calendar: day keys, workday flags, rollups, labels and indexes per day, plus the Unknown
    and Indefinite members."""
    begin_year, end_year = seed_years(spark, tables_dir, begin_year, end_year)
    holidays = _holidays(spark, tables_dir)
    days = cal.calendar_days(spark, begin_year, end_year)
    flags = cal.flag_workdays(days, holidays).select("date_key", "weekday_ind", "holiday_ind", "workday_ind")
    rollups = cal.calendar_rollups(spark, begin_year, end_year, holidays)
    labels = cal.calendar_labels(days)
    index = cal.calendar_index(days, as_of)
    full = days.join(flags, "date_key").join(rollups, "date_key").join(labels, "date_key").join(index, "date_key")
    members = cal.calendar_sentinels(spark, days.filter(F.lit(False))).select("date_key", "calendar_date", "day_of_week", "week_key",
                                                                  "month_key", "quarter_key", "year", "day_desc_01")
    return full.unionByName(members, allowMissingColumns=True)


def rebuild_calendar(spark: SparkSession, tables_dir: str, as_of=AS_OF, begin_year=BEGIN_YEAR, end_year=END_YEAR) -> DataFrame:
    """Rebuild the mart calendar; the table is overwritten."""
    return full_refresh(calendar_table(spark, tables_dir, as_of, begin_year, end_year), new_table_path(spark, "calendar"))


def _bounds(spark, tables_dir):
    return fiscal.fiscal_period_bounds(read_table(spark, tables_dir, "fiscal_periods"))


def fiscal_period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fiscal periods with derived ends, quarters, keys, closed flag and display date."""
    return _bounds(spark, tables_dir)


def fiscal_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day fiscal weeks of every period."""
    return fiscal.fiscal_weeks(_bounds(spark, tables_dir))


def fiscal_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every covered day placed in its fiscal week, period, quarter and year."""
    return fiscal.fiscal_calendar(_bounds(spark, tables_dir)).drop("calendar_date")


def fiscal_index(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Distance of each fiscal day's units from those holding ``as_of``."""
    return fiscal.fiscal_index(fiscal.fiscal_calendar(_bounds(spark, tables_dir)), as_of)


def fiscal_closed_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each fiscal day's period and year from the latest closed ones."""
    bounds = _bounds(spark, tables_dir)
    return fiscal.closed_index(fiscal.fiscal_calendar(bounds), bounds)


def fiscal_calendar_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiscal day, the bounds and the days, weekdays and workdays of its week, period, quarter and year."""
    rollups = fiscal.fiscal_rollups(fiscal.fiscal_calendar(_bounds(spark, tables_dir)), _holidays(spark, tables_dir))
    return rollups.select("date_key", *[f"fiscal_{unit}_{name}" for unit in fiscal.UNITS for name in ("begin_date", "end_date", "days", "weekdays", "workdays")])


def fiscal_table(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The fiscal calendar: placement, ordinals, counts, workdays and bounds of every unit, labels, as-of
    and closed-period indexes."""
    bounds = _bounds(spark, tables_dir)
    days = fiscal.fiscal_calendar(bounds)
    rollups = fiscal.fiscal_rollups(days, _holidays(spark, tables_dir))
    return (
        days.drop("calendar_date")
        .join(rollups.select("date_key", *[c for c in rollups.columns if c not in days.columns]), "date_key")
        .join(fiscal.fiscal_labels(days, bounds), "date_key")
        .join(fiscal.fiscal_index(days, as_of), "date_key")
        .join(fiscal.closed_index(days, bounds), "date_key")
    )


def rebuild_fiscal_calendar(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Rebuild the fiscal calendar; the table is overwritten."""
    return full_refresh(fiscal_table(spark, tables_dir, as_of), new_table_path(spark, "fiscal_calendar"))


def orders_per_workday_by_month(spark: SparkSession, tables_dir: str, first_month=(2014, 1), last_month=(2017, 12)) -> DataFrame:
    """Orders dated in each month against the month's workdays.

    Orders are counted per month first (partial aggregation), so only one row per month
    meets the calendar.
    """
    begin = dt.date(first_month[0], first_month[1], 1)
    end = (dt.date(last_month[0] + (last_month[1] == 12), last_month[1] % 12 + 1, 1) - dt.timedelta(days=1))
    days = cal.flag_workdays(cal.with_day_keys(cal.day_rows(spark, begin, end)), _holidays(spark, tables_dir))
    months = days.groupBy("month_key").agg(F.sum("workday_ind").cast("int").alias("workday_ct"))
    orders = (
        staged_order_columns(spark, tables_dir, "order_date")
        .filter(F.col("order_date").between(F.lit(begin), F.lit(end)))
        .groupBy((F.year("order_date") * 100 + F.month("order_date")).alias("month_key"))
        .agg(F.count(F.lit(1)).alias("order_ct"))
    )
    ratio = F.round(F.col("order_ct").cast("decimal(20,0)") / F.col("workday_ct").cast("decimal(20,0)"), 2)
    return months.join(orders, "month_key", "left").select(
        "month_key", "workday_ct",
        F.coalesce(F.col("order_ct"), F.lit(0)).cast("bigint").alias("order_ct"),
        F.when(F.col("workday_ct") > 0, ratio).cast("decimal(20,2)").alias("orders_per_workday"),
    )


def order_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, quantity and revenue of every order that has lines and was placed in a fiscal period.

    Lines are first reduced to one row per order (map-side combine), then joined to the order
    view, then to the day-to-period map (one row per covered day, broadcast), so the large
    join is between two tables of one row per order.
    """
    price = F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")
    per_order = staged_order_line_view(spark, tables_dir).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum(price).alias("revenue"))
    day_map = fiscal.fiscal_period_bounds(read_table(spark, tables_dir, "fiscal_periods")).where("begin_date <= end_date").select(
        "fiscal_year", "fiscal_period_of_year", F.explode(F.sequence("begin_date", "end_date")).alias("order_date"))
    return per_order.join(staged_order_columns(spark, tables_dir, "order_date"), "order_id").join(F.broadcast(day_map), "order_date")


def revenue_by_fiscal_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line volume and revenue per fiscal period, placing lines by their order's date."""
    return order_revenue(spark, tables_dir).groupBy("fiscal_year", "fiscal_period_of_year").agg(
        F.sum("lines").cast("bigint").alias("line_ct"),
        F.count(F.lit(1)).cast("bigint").alias("order_ct"),
        F.sum("quantity").cast("bigint").alias("quantity_sum"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def fiscal_day_keys(bounds: DataFrame) -> DataFrame:
    """Date key to fiscal period key for every covered day."""
    return fiscal.fiscal_days(bounds).select(date_key("calendar_date").alias("date_key"), "fiscal_period_key")
