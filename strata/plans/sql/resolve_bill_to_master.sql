WITH x AS (
    SELECT customer_id, min(bill_to_customer_id) AS bill_to FROM customer_snapshots
    WHERE process_batch_key = (SELECT max(process_batch_key) FROM customer_snapshots) GROUP BY customer_id
)
SELECT o.order_id, CAST(o.customer_id AS VARCHAR) || '#WWI' AS customer_uid,
       CASE WHEN x.bill_to IS NOT NULL AND x.bill_to <> x.customer_id THEN CAST(x.bill_to AS VARCHAR) || '#WWI'
            ELSE CAST(o.customer_id AS VARCHAR) || '#WWI' END AS master_customer_uid
FROM {staged_order_view} o LEFT JOIN x ON x.customer_id = o.customer_id
