SELECT o.order_id, CAST(o.customer_id AS VARCHAR) || '#WWI' AS customer_uid, v.version_key AS customer_version_key,
       v.entity_key AS customer_entity_key, v.customer_legal_name, v.source_delete_ind AS customer_deleted
FROM {staged_order_view} o
LEFT JOIN {part_customer_settled} v ON v.customer_uid = CAST(o.customer_id AS VARCHAR) || '#WWI'
    AND v.version_dtm <= o.last_edited_when AND (v.end_version_dtmx IS NULL OR o.last_edited_when < v.end_version_dtmx)
