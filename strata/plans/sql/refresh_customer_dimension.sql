WITH c AS (SELECT * FROM {part_customer_settled} WHERE version_latest_ind),
o AS (SELECT customer_uid, max(sales_order_date) AS d FROM {part_sales_order_settled} WHERE version_current_ind GROUP BY ALL)
SELECT c.entity_key AS customer_key, c.customer_legal_name, c.parent_organization_name, c.customer_nbr,
       c.risk_score_val, o.d AS last_sales_order_date,
       (SELECT max(process_batch_key) FROM process_runs) AS process_batch_key
FROM c LEFT JOIN o ON o.customer_uid = c.customer_uid
