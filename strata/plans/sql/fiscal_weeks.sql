SELECT CAST(strftime(s, '%Y%m%d') AS INTEGER) AS fiscal_week_key, fiscal_period_key,
       s AS fiscal_week_begin_date, least(CAST(s + 6 AS DATE), end_date) AS fiscal_week_end_date,
       CAST(row_number() OVER (PARTITION BY fiscal_period_key ORDER BY s) AS INTEGER) AS fiscal_week_of_period
FROM (SELECT b.fiscal_period_key, b.end_date,
             CAST(unnest(generate_series(CAST(b.begin_date AS TIMESTAMP), CAST(b.end_date AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS s
      FROM {part_fiscal_bounds} b)
