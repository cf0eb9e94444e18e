WITH lines AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC, process_batch_key DESC, order_id DESC NULLS LAST, stock_item_id DESC NULLS LAST, description DESC NULLS LAST, package_type_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, tax_rate DESC NULLS LAST, picked_quantity DESC NULLS LAST, picking_completed_when DESC NULLS LAST, last_edited_by DESC NULLS LAST) AS rn
                   FROM order_line_log) WHERE rn = 1
), orders AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC, process_batch_key DESC, customer_id DESC NULLS LAST, salesperson_person_id DESC NULLS LAST, picked_by_person_id DESC NULLS LAST, contact_person_id DESC NULLS LAST, backorder_order_id DESC NULLS LAST, order_date DESC NULLS LAST, expected_delivery_date DESC NULLS LAST, customer_purchase_order_number DESC NULLS LAST, is_undersupply_backordered DESC NULLS LAST, comments DESC NULLS LAST, delivery_instructions DESC NULLS LAST, internal_comments DESC NULLS LAST, picking_completed_when DESC NULLS LAST, last_edited_by DESC NULLS LAST) AS rn
                   FROM order_log) WHERE rn = 1
), periods AS (
    SELECT fiscal_year, fiscal_period_of_year, begin_date,
           CASE WHEN lead(begin_date) OVER w IS NULL THEN end_date ELSE CAST(lead(begin_date) OVER w - 1 AS DATE) END AS end_date
    FROM fiscal_periods WINDOW w AS (ORDER BY begin_date, fiscal_year, fiscal_period_of_year)
)
SELECT p.fiscal_year, p.fiscal_period_of_year, count(*) AS line_ct, count(DISTINCT l.order_id) AS order_ct,
       CAST(sum(l.quantity) AS BIGINT) AS quantity_sum,
       CAST(coalesce(sum(l.quantity * l.unit_price), 0) AS DECIMAL(38, 2)) AS revenue
FROM lines l JOIN orders o ON o.order_id = l.order_id
JOIN periods p ON o.order_date BETWEEN p.begin_date AND p.end_date
GROUP BY p.fiscal_year, p.fiscal_period_of_year
