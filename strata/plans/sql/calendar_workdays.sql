SELECT date_key,
       CASE WHEN day_of_week IN (1, 7) THEN 0 ELSE 1 END AS weekday_ind,
       CASE WHEN calendar_date IN (SELECT holiday_date FROM holidays) THEN 1 ELSE 0 END AS holiday_ind,
       CASE WHEN day_of_week NOT IN (1, 7) AND calendar_date NOT IN (SELECT holiday_date FROM holidays) THEN 1 ELSE 0 END AS workday_ind
FROM {part_calendar_days}
