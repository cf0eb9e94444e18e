SELECT CAST(fiscal_year * 100 + fiscal_period_of_year AS INTEGER) AS fiscal_period_key,
       fiscal_year, fiscal_period_of_year, begin_date,
       CASE WHEN lead(begin_date) OVER w IS NULL THEN end_date ELSE CAST(lead(begin_date) OVER w - 1 AS DATE) END AS end_date,
       CASE WHEN fiscal_period_of_year BETWEEN 1 AND 3 THEN 1 WHEN fiscal_period_of_year BETWEEN 4 AND 6 THEN 2
            WHEN fiscal_period_of_year BETWEEN 7 AND 9 THEN 3 ELSE 4 END AS fiscal_quarter_of_year,
       CASE WHEN fiscal_period_of_year BETWEEN 1 AND 12 THEN (fiscal_period_of_year - 1) % 3 + 1 ELSE 3 END AS fiscal_period_of_quarter,
       CAST(fiscal_year * 100 + CASE WHEN fiscal_period_of_year BETWEEN 1 AND 3 THEN 1 WHEN fiscal_period_of_year BETWEEN 4 AND 6 THEN 2
            WHEN fiscal_period_of_year BETWEEN 7 AND 9 THEN 3 ELSE 4 END AS INTEGER) AS fiscal_quarter_key,
       fiscal_period_closed_flag = 'Y' AS closed_ind,
       make_date(fiscal_year, display_month_of_year, 1) AS display_date
FROM fiscal_periods
WINDOW w AS (ORDER BY begin_date, fiscal_year, fiscal_period_of_year)
