SELECT 'order_log' AS source_table, r.channel_uid, max(l.last_edited_when) AS high_water_mark, count(*) AS row_ct
FROM order_log l LEFT JOIN process_runs r ON r.process_batch_key = l.process_batch_key
GROUP BY r.channel_uid
UNION ALL
SELECT 'order_line_log', r.channel_uid, max(l.last_edited_when), count(*)
FROM order_line_log l LEFT JOIN process_runs r ON r.process_batch_key = l.process_batch_key
GROUP BY r.channel_uid
