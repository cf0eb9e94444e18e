WITH d AS (
    SELECT CAST(t.d AS DATE) AS d FROM generate_series(TIMESTAMP '2014-01-01', TIMESTAMP '2017-12-31', INTERVAL 1 DAY) t(d)
), m AS (
    SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS month_key,
           CAST(count(*) FILTER (WHERE dayofweek(d) NOT IN (0, 6) AND d NOT IN (SELECT holiday_date FROM holidays)) AS INTEGER) AS workday_ct
    FROM d GROUP BY ALL
), o AS (
    SELECT year(order_date) * 100 + month(order_date) AS month_key, count(*) AS order_ct
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC, process_batch_key DESC, customer_id DESC NULLS LAST, salesperson_person_id DESC NULLS LAST, picked_by_person_id DESC NULLS LAST, contact_person_id DESC NULLS LAST, backorder_order_id DESC NULLS LAST, order_date DESC NULLS LAST, expected_delivery_date DESC NULLS LAST, customer_purchase_order_number DESC NULLS LAST, is_undersupply_backordered DESC NULLS LAST, comments DESC NULLS LAST, delivery_instructions DESC NULLS LAST, internal_comments DESC NULLS LAST, picking_completed_when DESC NULLS LAST, last_edited_by DESC NULLS LAST) AS rn
          FROM order_log) WHERE rn = 1 GROUP BY ALL
)
SELECT m.month_key, m.workday_ct, CAST(coalesce(o.order_ct, 0) AS BIGINT) AS order_ct,
       CAST(round(CAST(coalesce(o.order_ct, 0) AS DECIMAL(20, 0)) / m.workday_ct, 2) AS DECIMAL(20, 2)) AS orders_per_workday
FROM m LEFT JOIN o ON o.month_key = m.month_key
