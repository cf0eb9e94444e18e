SELECT process_uid, channel_uid, process_batch_key AS completed_process_batch_key,
       end_sequence_val AS completed_sequence_val, end_sequence_dtm AS completed_sequence_dtm,
       initiate_dtm, conclude_dtm
FROM (
    SELECT *, row_number() OVER (PARTITION BY process_uid, channel_uid
                                 ORDER BY conclude_dtm DESC NULLS LAST, process_batch_key DESC) AS rn
    FROM process_runs WHERE completed_ind = 1
) WHERE rn = 1
