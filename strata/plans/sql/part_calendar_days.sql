SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
       d AS calendar_date,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       CAST(strftime(d - CAST(dayofweek(d) AS INTEGER), '%Y%m%d') AS INTEGER) AS week_key,
       CAST(year(d) * 100 + month(d) AS INTEGER) AS month_key,
       CAST(month(d) AS INTEGER) AS month_of_year,
       CAST((month(d) - 1) % 3 + 1 AS INTEGER) AS month_of_quarter,
       CAST(quarter(d) AS INTEGER) AS quarter_of_year,
       CAST(year(d) * 100 + quarter(d) AS INTEGER) AS quarter_key,
       CAST(year(d) AS INTEGER) AS year,
       CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(d - make_date(year(d), (quarter(d) - 1) * 3 + 1, 1) + 1 AS INTEGER) AS day_of_quarter,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year
FROM (SELECT CAST(t.d AS DATE) AS d FROM generate_series(TIMESTAMP '2013-01-01', TIMESTAMP '2018-12-31', INTERVAL 1 DAY) t(d))
