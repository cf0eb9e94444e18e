WITH b AS (SELECT DISTINCT process_batch_key AS b FROM customer_snapshots WHERE process_batch_key IS NOT NULL ORDER BY 1 LIMIT 1 OFFSET 3),
c AS (SELECT *, min(version_key) OVER (PARTITION BY customer_uid) AS entity_key FROM {part_customer_history} WHERE version_batch_key <= (SELECT b FROM b)
      QUALIFY row_number() OVER (PARTITION BY customer_uid ORDER BY version_key DESC) = 1),
o AS (SELECT * FROM {part_sales_order_history} WHERE version_batch_key <= (SELECT b FROM b)
      QUALIFY row_number() OVER (PARTITION BY sales_order_uid ORDER BY version_key DESC) = 1),
d AS (SELECT customer_uid, max(sales_order_date) AS d FROM o WHERE NOT source_delete_ind GROUP BY customer_uid)
SELECT c.entity_key AS customer_key, c.customer_legal_name, c.parent_organization_name, c.customer_nbr, c.risk_score_val,
       d.d AS last_sales_order_date, (SELECT b FROM b) AS process_batch_key
FROM c LEFT JOIN d ON d.customer_uid = c.customer_uid
