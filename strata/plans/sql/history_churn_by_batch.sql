WITH k AS (
    SELECT 'customer' AS entity, version_batch_key, source_delete_ind,
           lag(source_delete_ind) OVER (PARTITION BY customer_uid ORDER BY version_key) AS prev_deleted
    FROM {part_customer_history}
    UNION ALL
    SELECT 'sales_order', version_batch_key, source_delete_ind,
           lag(source_delete_ind) OVER (PARTITION BY sales_order_uid ORDER BY version_key)
    FROM {part_sales_order_history}
)
SELECT entity, version_batch_key,
       count(*) FILTER (WHERE NOT source_delete_ind AND (prev_deleted IS NULL OR prev_deleted)) AS inserted_ct,
       count(*) FILTER (WHERE NOT source_delete_ind AND NOT coalesce(prev_deleted, true)) AS updated_ct,
       count(*) FILTER (WHERE source_delete_ind) AS deleted_ct
FROM k GROUP BY entity, version_batch_key
