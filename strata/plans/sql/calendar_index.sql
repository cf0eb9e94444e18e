SELECT date_key,
       CAST(calendar_date - DATE '2016-07-04' AS INTEGER) AS day_index,
       CAST(((calendar_date - CAST(dayofweek(calendar_date) AS INTEGER)) - DATE '2016-07-03') / 7 AS INTEGER) AS week_index,
       CAST(year * 12 + month_of_year - (2016 * 12 + 7) AS INTEGER) AS month_index,
       CAST(year * 4 + quarter_of_year - (2016 * 4 + 3) AS INTEGER) AS quarter_index,
       CAST(year - 2016 AS INTEGER) AS year_index
FROM {part_calendar_days}
