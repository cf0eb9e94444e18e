SELECT date_key, fiscal_year, fiscal_period_key, fiscal_quarter_key, fiscal_week_key, fiscal_day_of_week,
       fiscal_day_of_period, fiscal_day_of_quarter, fiscal_day_of_year, fiscal_period_days, fiscal_quarter_days,
       fiscal_year_days, fiscal_year_periods, fiscal_year_quarters, fiscal_year_closed_ind
FROM {part_fiscal_calendar}
