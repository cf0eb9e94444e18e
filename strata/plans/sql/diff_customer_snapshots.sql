WITH snaps AS (
    SELECT DISTINCT * FROM customer_snapshots WHERE customer_id IS NOT NULL AND process_batch_key IS NOT NULL
), grp AS (
    SELECT process_batch_key AS b, customer_id, count(*) AS copies, min(customer_name) AS nm,
           min(standard_discount_percentage) AS sdp
    FROM snaps GROUP BY ALL
), st AS (
    SELECT b, CAST(customer_id AS VARCHAR) || '#WWI' AS uid, copies > 1 AS conflict, nm,
           CAST(1 - sdp / 100 AS DECIMAL(20, 12)) AS risk
    FROM grp
), pairs AS (
    SELECT b, pb FROM (SELECT b, lag(b) OVER (ORDER BY b) AS pb FROM (SELECT DISTINCT b FROM st)) WHERE pb IS NOT NULL
), later AS (
    SELECT st.*, p.b AS pair_b FROM st JOIN pairs p ON p.b = st.b
), earlier AS (
    SELECT st.*, p.b AS pair_b FROM st JOIN pairs p ON p.pb = st.b
)
SELECT CAST(coalesce(l.pair_b, e.pair_b) AS BIGINT) AS process_batch_key, coalesce(l.uid, e.uid) AS customer_uid,
       CASE WHEN coalesce(l.conflict, false) OR coalesce(e.conflict, false) THEN 'reject'
            WHEN e.uid IS NULL THEN 'insert'
            WHEN l.uid IS NULL THEN 'delete'
            WHEN l.nm IS DISTINCT FROM e.nm OR l.risk IS DISTINCT FROM e.risk THEN 'update'
            ELSE 'ignore' END AS action
FROM later l FULL JOIN earlier e ON l.pair_b = e.pair_b AND l.uid = e.uid
