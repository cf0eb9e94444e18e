SELECT h.*,
       lead(version_key) OVER w AS next_version_key,
       min(version_key) OVER (PARTITION BY customer_uid) AS entity_key,
       CAST(row_number() OVER w AS INTEGER) AS version_index,
       lead(version_key) OVER w IS NULL AS version_latest_ind,
       lead(version_key) OVER w IS NULL AND NOT source_delete_ind AS version_current_ind,
       lead(version_dtm) OVER w AS end_version_dtmx,
       lead(version_batch_key) OVER w - 1 AS end_version_batch_key,
       lead(source_rev_dtm) OVER w AS end_source_rev_dtmx
FROM {part_customer_history} h
WINDOW w AS (PARTITION BY customer_uid ORDER BY version_key)
