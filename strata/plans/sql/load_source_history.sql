WITH st AS (
    SELECT DISTINCT process_batch_key AS b, source_code AS uid FROM company_regions WHERE process_batch_key IS NOT NULL
), loads AS (
    SELECT b, lead(b) OVER (ORDER BY b) AS nb FROM (SELECT DISTINCT b FROM st)
), seen AS (
    SELECT st.*, l.nb, lead(st.b) OVER (PARTITION BY st.uid ORDER BY st.b) AS seen_next
    FROM st JOIN loads l ON l.b = st.b
), ev AS (
    SELECT uid, b, 'value' AS kind FROM seen
    UNION ALL
    SELECT uid, nb, 'absent' FROM seen WHERE nb IS NOT NULL AND (seen_next IS NULL OR seen_next <> nb)
), fl AS (
    SELECT *, CASE WHEN kind = 'value' AND coalesce(lag(kind) OVER w, 'absent') = 'absent' THEN 'insert'
                   WHEN kind = 'absent' AND lag(kind) OVER w = 'value' THEN 'delete' END AS action
    FROM ev WINDOW w AS (PARTITION BY uid ORDER BY b)
), carried AS (
    SELECT *, last_value(CASE WHEN action = 'insert' THEN b END IGNORE NULLS)
              OVER (PARTITION BY uid ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_b
    FROM fl
)
SELECT CAST(999 + row_number() OVER (ORDER BY c.b, c.uid) AS BIGINT) AS version_key,
       c.uid AS source_uid, c.uid AS source_name,
       r2.initiate_dtm AS source_rev_dtm, CAST(NULL AS VARCHAR) AS source_rev_actor,
       action = 'delete' AS source_delete_ind, r.initiate_dtm AS version_dtm, CAST(c.b AS BIGINT) AS version_batch_key
FROM carried c
LEFT JOIN process_runs r ON r.process_batch_key = c.b
LEFT JOIN process_runs r2 ON r2.process_batch_key = CASE WHEN action = 'delete' THEN prev_b ELSE c.b END
WHERE action IS NOT NULL
