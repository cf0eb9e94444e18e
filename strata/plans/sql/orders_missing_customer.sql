SELECT order_id, customer_id FROM {staged_order_view} o
WHERE o.customer_id IS NULL OR o.customer_id NOT IN (
    SELECT customer_id FROM customer_snapshots
    WHERE process_batch_key = (SELECT max(process_batch_key) FROM customer_snapshots) AND customer_id IS NOT NULL)
