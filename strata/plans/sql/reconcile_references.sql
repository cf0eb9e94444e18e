WITH m1 AS (SELECT customer_id AS k FROM order_log WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_snapshots WHERE customer_id IS NOT NULL)),
m2 AS (SELECT order_id AS k FROM order_line_log WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM order_log WHERE order_id IS NOT NULL)),
m3 AS (SELECT order_id AS k FROM order_log WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM order_line_log WHERE order_id IS NOT NULL)),
m4 AS (SELECT last_edited_by AS k FROM customer_snapshots WHERE last_edited_by IS NULL OR last_edited_by NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)),
m5 AS (SELECT salesperson_person_id AS k FROM order_log WHERE salesperson_person_id IS NULL OR salesperson_person_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)),
m6 AS (SELECT bill_to_customer_id AS k FROM customer_snapshots WHERE bill_to_customer_id IS NULL OR bill_to_customer_id NOT IN (SELECT customer_id FROM customer_snapshots WHERE customer_id IS NOT NULL))
SELECT 'order_customer' AS relationship, 'forward' AS direction, count(*) AS missing_row_ct, count(DISTINCT k) + coalesce(max(CASE WHEN k IS NULL THEN 1 ELSE 0 END), 0) AS missing_key_ct FROM m1
UNION ALL SELECT 'line_order', 'forward', count(*), count(DISTINCT k) + coalesce(max(CASE WHEN k IS NULL THEN 1 ELSE 0 END), 0) FROM m2
UNION ALL SELECT 'line_order', 'reverse', count(*), count(DISTINCT k) + coalesce(max(CASE WHEN k IS NULL THEN 1 ELSE 0 END), 0) FROM m3
UNION ALL SELECT 'customer_editor', 'forward', count(*), count(DISTINCT k) + coalesce(max(CASE WHEN k IS NULL THEN 1 ELSE 0 END), 0) FROM m4
UNION ALL SELECT 'order_salesperson', 'forward', count(*), count(DISTINCT k) + coalesce(max(CASE WHEN k IS NULL THEN 1 ELSE 0 END), 0) FROM m5
UNION ALL SELECT 'customer_bill_to', 'forward', count(*), count(DISTINCT k) + coalesce(max(CASE WHEN k IS NULL THEN 1 ELSE 0 END), 0) FROM m6
