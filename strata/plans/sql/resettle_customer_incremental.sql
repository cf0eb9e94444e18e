SELECT version_key, customer_uid, next_version_key, entity_key, version_index, version_latest_ind,
       version_current_ind, end_version_dtmx, end_version_batch_key, end_source_rev_dtmx
FROM {part_customer_settled}
