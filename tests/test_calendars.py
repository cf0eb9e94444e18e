"""Calendar and fiscal calendar worked cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.operators import calendars as cal
from strata.plans import calendar


def test_gregorian_worked_cases(spark):
    holidays = spark.createDataFrame([(dt.date(2012, 7, 4), "Independence Day")], "holiday_date date, holiday_desc string")
    days = cal.calendar_days(spark, 2010, 2012)
    d = days.filter(F.col("date_key") == 20120704).first()
    assert (d["day_of_week"], d["week_key"], d["quarter_key"], d["month_of_quarter"], d["day_of_year"]) == (4, 20120701, 201203, 1, 186)
    assert days.filter(F.col("date_key") == 20100101).first()["week_key"] == 20091227
    r = cal.calendar_rollups(spark, 2010, 2012, holidays).filter(F.col("date_key") == 20120704).first()
    assert (r["week_workdays"], r["month_weekdays"], r["month_workdays"]) == (4, 22, 21)
    assert cal.calendar_rollups(spark, 2010, 2012, holidays).filter(F.col("date_key") == 20100101).first()["week_days"] == 7
    i = cal.calendar_index(days, dt.date(2012, 7, 4)).filter(F.col("date_key") == 20120630).first()
    assert (i["day_index"], i["week_index"], i["month_index"], i["quarter_index"], i["year_index"]) == (-4, -1, -1, -1, 0)
    outside = cal.calendar_index(days, dt.date(2030, 1, 1)).filter(F.col("day_index").isNotNull()).count()
    assert outside == 0


def periods_454(spark, start=dt.date(2010, 5, 30)):
    # Made-up fiscal year: 4-5-4 weeks per quarter from the given Sunday.
    rows, begin = [], start
    for p in range(1, 13):
        weeks = 5 if p % 3 == 2 else 4
        rows.append((2010, p, begin, None, "Y", (5 + p) % 12 + 1))
        begin = begin + dt.timedelta(weeks=weeks)
    return spark.createDataFrame(rows, "fiscal_year int, fiscal_period_of_year int, begin_date date, end_date date, "
                                       "fiscal_period_closed_flag string, display_month_of_year int")


def test_calendar_years_do_not_follow_the_holidays(spark, tmp_path):
    spark.createDataFrame([(dt.date(2015, 1, 1), "made up")], "holiday_date date, holiday_desc string").write.parquet(f"{tmp_path}/holidays.parquet")
    flags = calendar.calendar_workdays(spark, str(tmp_path))
    assert flags.agg(F.min("date_key"), F.max("date_key")).first()[:] == (20130101, 20181231)
