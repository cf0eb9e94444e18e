SELECT f.*, y.periods AS fiscal_year_periods, y.quarters AS fiscal_year_quarters, y.all_closed AS fiscal_year_closed_ind
FROM {part_fiscal_days} f
JOIN (SELECT fiscal_year, CAST(count(DISTINCT fiscal_period_key) AS INTEGER) AS periods,
             CAST(count(DISTINCT fiscal_quarter_key) AS INTEGER) AS quarters, bool_and(closed_ind) AS all_closed
      FROM {part_fiscal_days} GROUP BY fiscal_year) y ON y.fiscal_year = f.fiscal_year
