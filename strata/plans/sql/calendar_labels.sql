SELECT date_key,
       strftime(calendar_date, '%m/%d/%Y') AS day_desc_01,
       strftime(calendar_date, '%d-%b-%Y') AS day_desc_02,
       strftime(calendar_date, '%Y-%m-%d') AS day_desc_03,
       strftime(calendar_date, '%B ') || day(calendar_date) || strftime(calendar_date, ', %Y') AS day_desc_04,
       strftime(calendar_date, '%a') AS weekday_desc_01,
       strftime(calendar_date, '%A') AS weekday_desc_02,
       strftime(ws, '%m/%d/%Y') AS week_desc_01,
       strftime(ws, '%b-%d') AS week_desc_02,
       strftime(ws, '%B ') || day(ws) || strftime(ws, ', %Y') AS week_desc_03,
       strftime(ws, '%b-%d') || ' To ' || strftime(ws + 6, '%b-%d') AS week_desc_04,
       strftime(calendar_date, '%b-%Y') AS month_desc_01,
       strftime(calendar_date, '%B %Y') AS month_desc_02,
       strftime(calendar_date, '%Y-%b') AS month_desc_03,
       strftime(calendar_date, '%B') AS month_of_year_desc_01,
       strftime(calendar_date, '%b') AS month_of_year_desc_02,
       'Q' || quarter_of_year || '-' || year AS quarter_desc_01,
       year || '-Q' || quarter_of_year AS quarter_desc_02,
       'Quarter ' || quarter_of_year || ', ' || year AS quarter_desc_03,
       'Q' || quarter_of_year AS quarter_of_year_desc_01,
       'Quarter ' || quarter_of_year AS quarter_of_year_desc_02,
       CAST(year AS VARCHAR) AS year_desc_01
FROM (SELECT *, calendar_date - CAST(dayofweek(calendar_date) AS INTEGER) AS ws FROM {part_calendar_days})
