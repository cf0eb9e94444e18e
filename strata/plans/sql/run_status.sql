SELECT process_batch_key, process_uid, channel_uid,
       CASE WHEN conclude_dtm IS NULL THEN 'Started'
            WHEN completed_ind = 1 AND coalesce(exception_record_ct, 0) > 0 THEN 'Completed With Exceptions'
            WHEN completed_ind = 1 THEN 'Completed'
            ELSE 'Failed' END AS status,
       CASE WHEN epoch_ms(date_trunc('millisecond', conclude_dtm)) - epoch_ms(date_trunc('millisecond', initiate_dtm)) <= 432000000
            THEN CAST((epoch_ms(date_trunc('millisecond', conclude_dtm)) - epoch_ms(date_trunc('millisecond', initiate_dtm))) / 1000.0 AS DECIMAL(20, 3))
       END AS duration_sec
FROM process_runs
