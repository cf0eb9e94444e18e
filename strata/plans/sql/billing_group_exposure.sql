WITH RECURSIVE snapshot AS (
    SELECT customer_id, min(bill_to_customer_id) AS bill_to, max(credit_limit) AS credit_limit FROM customer_snapshots
    WHERE process_batch_key = (SELECT max(process_batch_key) FROM customer_snapshots) GROUP BY customer_id
), walk AS (
    SELECT customer_id, customer_id AS here, [customer_id] AS path FROM snapshot
    UNION ALL
    SELECT w.customer_id, s.bill_to, list_append(w.path, s.bill_to) FROM walk w JOIN snapshot s ON s.customer_id = w.here
    WHERE NOT list_contains(w.path, s.bill_to)
), ends AS (
    SELECT customer_id, max_by(here, len(path)) AS here, max_by(path, len(path)) AS path FROM walk GROUP BY customer_id
), payers AS (
    SELECT e.customer_id, CASE WHEN s.bill_to IS NULL THEN e.here ELSE list_min(e.path[list_position(e.path, s.bill_to):]) END AS payer
    FROM ends e LEFT JOIN snapshot s ON s.customer_id = e.here
), orders AS (
    SELECT coalesce(p.payer, o.customer_id) AS payer, coalesce(v.value_usd, CAST(0 AS DECIMAL(38, 2))) AS value
    FROM {staged_order_view} o JOIN {order_value_in_currency} v ON v.order_id = o.order_id
    LEFT JOIN payers p ON p.customer_id = o.customer_id WHERE o.picking_completed_when IS NULL
), both_sides AS (
    SELECT payer, 1 AS customers, 0 AS orders, CAST(0 AS DECIMAL(38, 2)) AS value FROM payers UNION ALL SELECT payer, 0, 1, value FROM orders
)
SELECT CAST(b.payer AS BIGINT) AS payer_customer_id, CAST(sum(customers) AS BIGINT) AS customer_ct, CAST(sum(orders) AS BIGINT) AS open_order_ct,
       CAST(sum(value) AS DECIMAL(38, 2)) AS open_value, any_value(s.credit_limit) AS credit_limit,
       any_value(s.credit_limit) - CAST(sum(value) AS DECIMAL(38, 2)) AS available_credit
FROM both_sides b LEFT JOIN snapshot s ON s.customer_id = b.payer GROUP BY b.payer
