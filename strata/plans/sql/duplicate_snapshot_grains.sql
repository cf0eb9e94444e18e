SELECT process_batch_key, customer_id, sum(n) AS row_ct, count(*) AS distinct_ct
FROM (SELECT *, count(*) AS n FROM customer_snapshots GROUP BY ALL)
GROUP BY process_batch_key, customer_id HAVING sum(n) > 1
