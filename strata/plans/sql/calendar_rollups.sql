WITH d AS (
    SELECT CAST(t.d AS DATE) AS d FROM generate_series(TIMESTAMP '2012-01-01', TIMESTAMP '2019-12-31', INTERVAL 1 DAY) t(d)
), f AS (
    SELECT d, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
           d - CAST(dayofweek(d) AS INTEGER) AS wk, year(d) * 100 + month(d) AS mk, year(d) * 100 + quarter(d) AS qk, year(d) AS yk,
           CASE WHEN dayofweek(d) IN (0, 6) THEN 0 ELSE 1 END AS wd,
           CASE WHEN dayofweek(d) NOT IN (0, 6) AND d NOT IN (SELECT holiday_date FROM holidays) THEN 1 ELSE 0 END AS wk_d
    FROM d
)
SELECT date_key,
       min(d) OVER w AS week_begin_date, max(d) OVER w AS week_end_date, CAST(count(*) OVER w AS INTEGER) AS week_days,
       CAST(sum(wd) OVER w AS INTEGER) AS week_weekdays, CAST(sum(wk_d) OVER w AS INTEGER) AS week_workdays,
       min(d) OVER m AS month_begin_date, max(d) OVER m AS month_end_date, CAST(count(*) OVER m AS INTEGER) AS month_days,
       CAST(sum(wd) OVER m AS INTEGER) AS month_weekdays, CAST(sum(wk_d) OVER m AS INTEGER) AS month_workdays,
       min(d) OVER q AS quarter_begin_date, max(d) OVER q AS quarter_end_date, CAST(count(*) OVER q AS INTEGER) AS quarter_days,
       CAST(sum(wd) OVER q AS INTEGER) AS quarter_weekdays, CAST(sum(wk_d) OVER q AS INTEGER) AS quarter_workdays,
       min(d) OVER y AS year_begin_date, max(d) OVER y AS year_end_date, CAST(count(*) OVER y AS INTEGER) AS year_days,
       CAST(sum(wd) OVER y AS INTEGER) AS year_weekdays, CAST(sum(wk_d) OVER y AS INTEGER) AS year_workdays,
       3 AS quarter_months, 12 AS year_months, 4 AS year_quarters
FROM f
WINDOW w AS (PARTITION BY wk), m AS (PARTITION BY mk), q AS (PARTITION BY qk), y AS (PARTITION BY yk)
QUALIFY year(d) BETWEEN 2013 AND 2018
