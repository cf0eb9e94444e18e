WITH snaps AS (
    SELECT DISTINCT * FROM customer_snapshots
    WHERE customer_id IS NOT NULL AND process_batch_key IS NOT NULL
), grp AS (
    SELECT process_batch_key, customer_id, count(*) AS copies FROM snaps GROUP BY ALL
), states AS (
    SELECT g.process_batch_key AS b,
           CAST(g.customer_id AS VARCHAR) || '#WWI' AS customer_uid,
           g.copies > 1 AS conflict,
           s.customer_name AS customer_legal_name,
           s.customer_name AS parent_organization_name,
           CAST(s.customer_id AS VARCHAR) AS customer_nbr,
           CAST(1 - s.standard_discount_percentage / 100 AS DECIMAL(20, 12)) AS risk_score_val,
           CASE WHEN g.copies = 1 THEN 'WWI' END AS source_uid,
           s.valid_from AS source_rev_dtm,
           p.full_name AS source_rev_actor
    FROM grp g
    LEFT JOIN snaps s ON g.copies = 1 AND s.process_batch_key = g.process_batch_key AND s.customer_id = g.customer_id
    LEFT JOIN people p ON p.person_id = s.last_edited_by
), batches AS (
    SELECT b, lead(b) OVER (ORDER BY b) AS nb FROM (SELECT DISTINCT b FROM states)
), seen AS (
    SELECT st.*, bt.nb, lead(st.b) OVER (PARTITION BY st.customer_uid ORDER BY st.b) AS seen_next
    FROM states st JOIN batches bt ON st.b = bt.b
), events AS (
    SELECT customer_uid, b, 'value' AS kind, customer_legal_name, parent_organization_name, customer_nbr,
           risk_score_val, source_uid, source_rev_dtm, source_rev_actor
    FROM seen WHERE NOT conflict
    UNION ALL
    SELECT customer_uid, nb, 'absent', NULL, NULL, NULL, NULL, NULL, NULL, NULL
    FROM seen WHERE nb IS NOT NULL AND (seen_next IS NULL OR seen_next <> nb)
), flagged AS (
    SELECT *,
        CASE
            WHEN kind = 'value' AND (lag(kind) OVER w IS NULL OR lag(kind) OVER w = 'absent') THEN 'insert'
            WHEN kind = 'value' AND (lag(customer_legal_name) OVER w IS DISTINCT FROM customer_legal_name
                 OR lag(parent_organization_name) OVER w IS DISTINCT FROM parent_organization_name
                 OR lag(customer_nbr) OVER w IS DISTINCT FROM customer_nbr
                 OR lag(risk_score_val) OVER w IS DISTINCT FROM risk_score_val) THEN 'update'
            WHEN kind = 'absent' AND lag(kind) OVER w = 'value' THEN 'delete'
        END AS action
    FROM events
    WINDOW w AS (PARTITION BY customer_uid ORDER BY b)
), carried AS (
    SELECT *,
        last_value(CASE WHEN action IN ('insert', 'update') THEN struct_pack(
            customer_legal_name, parent_organization_name, customer_nbr, risk_score_val,
            source_uid, source_rev_dtm, source_rev_actor) END IGNORE NULLS)
        OVER (PARTITION BY customer_uid ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM flagged
)
SELECT * FROM carried
