WITH done AS (
    SELECT process_batch_key FROM process_runs WHERE process_uid = 'extract.sales_orders' AND completed_ind = 1
), received AS (
    SELECT DISTINCT order_id, process_batch_key AS b FROM order_log WHERE process_batch_key IN (SELECT * FROM done)
), states AS (
    SELECT DISTINCT ON (r.order_id, r.b) r.order_id, r.b, l.customer_id, l.order_date, l.last_edited_when, l.last_edited_by
    FROM received r JOIN order_log l ON l.order_id = r.order_id AND l.process_batch_key <= r.b
        AND l.process_batch_key IN (SELECT * FROM done)
    ORDER BY r.order_id, r.b, l.last_edited_when DESC, l.process_batch_key DESC, l.customer_id DESC,
             l.order_date DESC, l.last_edited_by DESC
), ev AS (
    SELECT *, CAST(order_id AS VARCHAR) || '#WWI' AS sales_order_uid,
           lag(customer_id) OVER w AS prev_customer, lag(order_date) OVER w AS prev_date,
           row_number() OVER w AS rn
    FROM states WINDOW w AS (PARTITION BY order_id ORDER BY b)
)
SELECT CAST(999 + row_number() OVER (ORDER BY ev.b, ev.sales_order_uid) AS BIGINT) AS version_key,
       ev.sales_order_uid,
       'NA' AS revenue_legal_entity_uid,
       CAST(ev.customer_id AS VARCHAR) || '#WWI' AS customer_uid,
       ev.order_date AS sales_order_date,
       CAST(ev.order_id AS VARCHAR) AS sales_order_nbr,
       CAST(NULL AS DECIMAL(20, 12)) AS tax_amt,
       CAST(NULL AS DECIMAL(20, 12)) AS freight_amt,
       'WWI' AS source_uid,
       ev.last_edited_when AS source_rev_dtm,
       p.full_name AS source_rev_actor,
       false AS source_delete_ind,
       r.initiate_dtm AS version_dtm,
       CAST(ev.b AS BIGINT) AS version_batch_key
FROM ev
LEFT JOIN people p ON p.person_id = ev.last_edited_by
LEFT JOIN process_runs r ON r.process_batch_key = ev.b
WHERE ev.rn = 1 OR ev.prev_customer IS DISTINCT FROM ev.customer_id OR ev.prev_date IS DISTINCT FROM ev.order_date
