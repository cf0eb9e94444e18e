WITH days AS (
    SELECT *, CAST(isodow(d) < 6 AS INTEGER) AS weekday, CAST(isodow(d) < 6 AND d NOT IN (SELECT holiday_date FROM holidays) AS INTEGER) AS workday
    FROM {part_fiscal_days}
)
SELECT date_key,
       min(d) OVER week AS fiscal_week_begin_date, max(d) OVER week AS fiscal_week_end_date, CAST(count(*) OVER week AS INTEGER) AS fiscal_week_days,
       CAST(sum(weekday) OVER week AS INTEGER) AS fiscal_week_weekdays, CAST(sum(workday) OVER week AS INTEGER) AS fiscal_week_workdays,
       min(d) OVER period AS fiscal_period_begin_date, max(d) OVER period AS fiscal_period_end_date, CAST(count(*) OVER period AS INTEGER) AS fiscal_period_days,
       CAST(sum(weekday) OVER period AS INTEGER) AS fiscal_period_weekdays, CAST(sum(workday) OVER period AS INTEGER) AS fiscal_period_workdays,
       min(d) OVER quarter AS fiscal_quarter_begin_date, max(d) OVER quarter AS fiscal_quarter_end_date, CAST(count(*) OVER quarter AS INTEGER) AS fiscal_quarter_days,
       CAST(sum(weekday) OVER quarter AS INTEGER) AS fiscal_quarter_weekdays, CAST(sum(workday) OVER quarter AS INTEGER) AS fiscal_quarter_workdays,
       min(d) OVER year AS fiscal_year_begin_date, max(d) OVER year AS fiscal_year_end_date, CAST(count(*) OVER year AS INTEGER) AS fiscal_year_days,
       CAST(sum(weekday) OVER year AS INTEGER) AS fiscal_year_weekdays, CAST(sum(workday) OVER year AS INTEGER) AS fiscal_year_workdays
FROM days
WINDOW week AS (PARTITION BY fiscal_week_key), period AS (PARTITION BY fiscal_period_key), quarter AS (PARTITION BY fiscal_quarter_key), year AS (PARTITION BY fiscal_year)
