SELECT * FROM {part_calendar_days}
