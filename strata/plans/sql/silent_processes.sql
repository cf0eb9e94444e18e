SELECT process_uid, channel_uid, initiate_dtm FROM {part_process_state}
WHERE initiate_dtm < TIMESTAMP '2017-11-29 00:00:00'
