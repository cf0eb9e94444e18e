WITH st AS (SELECT * FROM {part_process_state}),
req AS (
    SELECT DISTINCT process_uid, channel_uid,
           CASE WHEN process_uid = 'load.sales_order' THEN 'extract.sales_orders' END AS limit_process_uid
    FROM process_runs
)
SELECT r.process_uid, r.channel_uid, s.completed_process_batch_key AS prior_process_batch_key,
       coalesce(s.completed_sequence_dtm, TIMESTAMP '1900-01-01 00:00:00') AS begin_dtm,
       CASE WHEN l.completed_sequence_dtm IS NULL OR l.completed_sequence_dtm > TIMESTAMP '2018-01-02 00:00:00'
            THEN TIMESTAMP '2018-01-02 00:00:00' ELSE l.completed_sequence_dtm END AS end_dtm,
       l.completed_process_batch_key AS limit_process_batch_key
FROM req r
LEFT JOIN st s ON s.process_uid = r.process_uid AND s.channel_uid = r.channel_uid
LEFT JOIN st l ON l.process_uid = r.limit_process_uid AND l.channel_uid = r.channel_uid
