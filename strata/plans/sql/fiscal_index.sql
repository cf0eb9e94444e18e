WITH r AS (SELECT * FROM {part_fiscal_ranked}),
a AS (SELECT * FROM r WHERE d = DATE '2016-07-04')
SELECT r.date_key,
       CAST(r.d - a.d AS INTEGER) AS fiscal_day_index,
       CAST(r.week_rank - a.week_rank AS INTEGER) AS fiscal_week_index,
       CAST(r.period_rank - a.period_rank AS INTEGER) AS fiscal_period_index,
       CAST(r.quarter_rank - a.quarter_rank AS INTEGER) AS fiscal_quarter_index,
       CAST(r.year_rank - a.year_rank AS INTEGER) AS fiscal_year_index
FROM r LEFT JOIN a ON true
