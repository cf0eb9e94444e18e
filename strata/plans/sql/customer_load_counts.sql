WITH ev AS (SELECT * FROM {part_customer_events}),
copies AS (
    SELECT process_batch_key AS b, customer_id, count(*) AS n
    FROM (SELECT DISTINCT * FROM customer_snapshots WHERE customer_id IS NOT NULL AND process_batch_key IS NOT NULL)
    GROUP BY ALL
), rej AS (SELECT b, count(*) FILTER (WHERE n > 1) AS rejected_ct FROM copies GROUP BY b),
cnt AS (
    SELECT b, count(*) FILTER (WHERE kind = 'value') AS source_ct,
           count(*) FILTER (WHERE action = 'insert') AS inserted_ct,
           count(*) FILTER (WHERE action = 'update') AS updated_ct,
           count(*) FILTER (WHERE action = 'delete') AS deleted_ct,
           count(*) FILTER (WHERE kind = 'value' AND action IS NULL) AS unprocessed_ct
    FROM ev GROUP BY b
)
SELECT r.b AS process_batch_key, coalesce(c.source_ct, 0) AS source_ct, coalesce(c.inserted_ct, 0) AS inserted_ct,
       coalesce(c.updated_ct, 0) AS updated_ct, coalesce(c.deleted_ct, 0) AS deleted_ct,
       coalesce(c.unprocessed_ct, 0) AS unprocessed_ct, r.rejected_ct
FROM rej r LEFT JOIN cnt c ON c.b = r.b
