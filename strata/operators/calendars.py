"""Gregorian calendar dimension: day rows with keys and positions, workday flags, period
rollups, display labels, sentinel members and relative-period indexes.

A calendar has one row per day (a few thousand rows for decades), so its windows may group
whole years; it is joined to facts of any size on the integer date key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.keys import date_key

UNKNOWN = "Unknown"
INDEFINITE = "Indefinite"
#: Keys of the member for an open-ended date, per level.
INDEFINITE_KEYS = {"date_key": 99999999, "week_key": 99999999, "month_key": 999999, "quarter_key": 999999, "year": 9999}


def day_rows(spark: SparkSession, begin, end) -> DataFrame:
    """One row (``calendar_date``) per day from ``begin`` to ``end`` inclusive."""
    span = spark.range(1).select(F.explode(F.sequence(F.lit(begin).cast("date"), F.lit(end).cast("date"))).alias("calendar_date"))
    return span


def week_start(col) -> F.Column:
    """The Sunday on or before a date."""
    d = F.col(col) if isinstance(col, str) else col
    return F.date_sub(d, F.dayofweek(d) - 1)


def quarter_start(col) -> F.Column:
    d = F.col(col) if isinstance(col, str) else col
    return F.make_date(F.year(d), (F.quarter(d) - 1) * 3 + 1, F.lit(1))


def with_day_keys(days: DataFrame) -> DataFrame:
    """Keys and positions of each day: date, week (its Sunday's date key), month, quarter and
    year keys; day of week (Sunday = 1), month of quarter, day of month, quarter and year."""
    d = F.col("calendar_date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("calendar_date"),
        F.dayofweek(d).alias("day_of_week"),
        date_key(week_start(d)).alias("week_key"),
        (F.year(d) * 100 + F.month(d)).alias("month_key"),
        F.month(d).alias("month_of_year"),
        ((F.month(d) - 1) % 3 + 1).alias("month_of_quarter"),
        F.quarter(d).alias("quarter_of_year"),
        (F.year(d) * 100 + F.quarter(d)).alias("quarter_key"),
        F.year(d).alias("year"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.datediff(d, quarter_start(d)) + 1).alias("day_of_quarter"),
        F.dayofyear(d).alias("day_of_year"),
    )


def calendar_days(spark: SparkSession, begin_year: int, end_year: int) -> DataFrame:
    """The day rows of whole years ``begin_year`` to ``end_year``."""
    return with_day_keys(day_rows(spark, dt.date(begin_year, 1, 1), dt.date(end_year, 12, 31)))


def flag_workdays(days: DataFrame, holidays: DataFrame, date_col: str = "calendar_date") -> DataFrame:
    """Add weekday, holiday and workday indicators (1/0).

    A weekday is Monday to Friday; a workday is a weekday that is no holiday. Holidays are
    reduced to distinct dates inside the calendar's span, so the broadcast side is never
    larger than the calendar itself.
    """
    bounds = days.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    hol = (
        holidays.select(F.col("holiday_date").alias("_hday"))
        .filter(F.col("_hday").between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
        .distinct()
        .withColumn("_is_holiday", F.lit(1))
    )
    weekday = F.when(F.dayofweek(date_col).isin(1, 7), 0).otherwise(1)
    out = days.join(F.broadcast(hol), F.col(date_col) == F.col("_hday"), "left")
    holiday = F.coalesce(F.col("_is_holiday"), F.lit(0))
    return out.withColumn("weekday_ind", weekday).withColumn("holiday_ind", holiday).withColumn(
        "workday_ind", F.when((weekday == 1) & (holiday == 0), 1).otherwise(0)
    ).drop("_hday", "_is_holiday")


LEVEL_KEYS = {"week": "week_key", "month": "month_key", "quarter": "quarter_key", "year": "year"}


def calendar_rollups(spark: SparkSession, begin_year: int, end_year: int, holidays: DataFrame) -> DataFrame:
    """Per day: begin and end date and day, weekday and workday counts of its week, month,
    quarter and year. The span is padded by a year on each side and trimmed afterwards, so
    weeks crossing the edges are whole."""
    padded = flag_workdays(calendar_days(spark, begin_year - 1, end_year + 1), holidays)
    cols = [F.col("date_key"), F.col("calendar_date")]
    for level, key in LEVEL_KEYS.items():
        w = Window.partitionBy(key)
        cols += [
            F.min("calendar_date").over(w).alias(f"{level}_begin_date"),
            F.max("calendar_date").over(w).alias(f"{level}_end_date"),
            F.count(F.lit(1)).over(w).cast("int").alias(f"{level}_days"),
            F.sum("weekday_ind").over(w).cast("int").alias(f"{level}_weekdays"),
            F.sum("workday_ind").over(w).cast("int").alias(f"{level}_workdays"),
        ]
    rolled = padded.select(*cols).filter(F.year("calendar_date").between(begin_year, end_year))
    return rolled.drop("calendar_date").withColumns({
        "quarter_months": F.lit(3), "year_months": F.lit(12), "year_quarters": F.lit(4),
    })


def calendar_labels(days: DataFrame) -> DataFrame:
    """Display strings per day at day, weekday, week, month, quarter and year level."""
    d = F.col("calendar_date")
    s = week_start(d)
    e = F.date_add(s, 6)
    q = F.quarter(d).cast("string")
    y = F.year(d).cast("string")
    return days.select(
        "date_key",
        F.date_format(d, "MM/dd/yyyy").alias("day_desc_01"),
        F.date_format(d, "dd-MMM-yyyy").alias("day_desc_02"),
        F.date_format(d, "yyyy-MM-dd").alias("day_desc_03"),
        F.date_format(d, "MMMM d, yyyy").alias("day_desc_04"),
        F.date_format(d, "EEE").alias("weekday_desc_01"),
        F.date_format(d, "EEEE").alias("weekday_desc_02"),
        F.date_format(s, "MM/dd/yyyy").alias("week_desc_01"),
        F.date_format(s, "MMM-dd").alias("week_desc_02"),
        F.date_format(s, "MMMM d, yyyy").alias("week_desc_03"),
        F.concat(F.date_format(s, "MMM-dd"), F.lit(" To "), F.date_format(e, "MMM-dd")).alias("week_desc_04"),
        F.date_format(d, "MMM-yyyy").alias("month_desc_01"),
        F.date_format(d, "MMMM yyyy").alias("month_desc_02"),
        F.date_format(d, "yyyy-MMM").alias("month_desc_03"),
        F.date_format(d, "MMMM").alias("month_of_year_desc_01"),
        F.date_format(d, "MMM").alias("month_of_year_desc_02"),
        F.concat(F.lit("Q"), q, F.lit("-"), y).alias("quarter_desc_01"),
        F.concat(y, F.lit("-Q"), q).alias("quarter_desc_02"),
        F.concat(F.lit("Quarter "), q, F.lit(", "), y).alias("quarter_desc_03"),
        F.concat(F.lit("Q"), q).alias("quarter_of_year_desc_01"),
        F.concat(F.lit("Quarter "), q).alias("quarter_of_year_desc_02"),
        y.alias("year_desc_01"),
    )


def calendar_sentinels(spark: SparkSession, days: DataFrame) -> DataFrame:
    """Day rows (with their first label) plus the Unknown and Indefinite members."""
    base = days.select(
        "date_key", "calendar_date", "day_of_week", "week_key", "month_key", "quarter_key", "year",
        F.date_format("calendar_date", "MM/dd/yyyy").alias("day_desc_01"),
    )
    schema = "date_key int, calendar_date date, day_of_week int, week_key int, month_key int, quarter_key int, year int, day_desc_01 string"
    k = INDEFINITE_KEYS
    members = spark.createDataFrame(
        [
            (0, None, None, 0, 0, 0, 0, UNKNOWN),
            (k["date_key"], None, None, k["week_key"], k["month_key"], k["quarter_key"], k["year"], INDEFINITE),
        ],
        schema,
    )
    return base.unionByName(members)


def calendar_index(days: DataFrame, as_of) -> DataFrame:
    """Signed distance of each day's day, week, month, quarter and year from those holding
    ``as_of`` (0 = the as-of period, -1 the previous one). All NULL when ``as_of`` lies outside
    the calendar. The anchor is a literal, so this is a projection with no join."""
    bounds = days.agg(F.min("calendar_date").alias("lo"), F.max("calendar_date").alias("hi")).first()
    a = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    inside = bounds["lo"] is not None and bounds["lo"] <= a <= bounds["hi"]
    d = F.col("calendar_date")
    anchor = F.lit(a)

    def idx(expr):
        return expr.cast("int") if inside else F.lit(None).cast("int")

    return days.select(
        "date_key",
        idx(F.datediff(d, anchor)).alias("day_index"),
        idx(F.datediff(week_start(d), week_start(anchor)) / 7).alias("week_index"),
        idx((F.year(d) * 12 + F.month(d)) - (a.year * 12 + a.month)).alias("month_index"),
        idx((F.year(d) * 4 + F.quarter(d)) - (a.year * 4 + (a.month - 1) // 3 + 1)).alias("quarter_index"),
        idx(F.year(d) - a.year).alias("year_index"),
    )
