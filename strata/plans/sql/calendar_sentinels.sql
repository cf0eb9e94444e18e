SELECT date_key, calendar_date, day_of_week, week_key, month_key, quarter_key, year, strftime(calendar_date, '%m/%d/%Y') AS day_desc_01
FROM {part_calendar_days}
UNION ALL SELECT 0, NULL, NULL, 0, 0, 0, 0, 'Unknown'
UNION ALL SELECT 99999999, NULL, NULL, 99999999, 999999, 999999, 9999, 'Indefinite'
