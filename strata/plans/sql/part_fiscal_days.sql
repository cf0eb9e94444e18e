SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d, fiscal_year, fiscal_period_key, fiscal_quarter_key,
       CAST(strftime(begin_date + CAST(floor((d - begin_date) / 7) * 7 AS INTEGER), '%Y%m%d') AS INTEGER) AS fiscal_week_key,
       CAST((d - begin_date) % 7 + 1 AS INTEGER) AS fiscal_day_of_week,
       CAST(d - begin_date + 1 AS INTEGER) AS fiscal_day_of_period,
       CAST(row_number() OVER (PARTITION BY fiscal_year, fiscal_quarter_key ORDER BY d) AS INTEGER) AS fiscal_day_of_quarter,
       CAST(row_number() OVER (PARTITION BY fiscal_year ORDER BY d) AS INTEGER) AS fiscal_day_of_year,
       CAST(count(*) OVER (PARTITION BY fiscal_period_key) AS INTEGER) AS fiscal_period_days,
       CAST(count(*) OVER (PARTITION BY fiscal_year, fiscal_quarter_key) AS INTEGER) AS fiscal_quarter_days,
       CAST(count(*) OVER (PARTITION BY fiscal_year) AS INTEGER) AS fiscal_year_days,
       closed_ind
FROM (SELECT b.*, CAST(unnest(generate_series(CAST(b.begin_date AS TIMESTAMP), CAST(b.end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
      FROM {part_fiscal_bounds} b)
