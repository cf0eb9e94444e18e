WITH orders AS (
    SELECT o.order_date, o.expected_delivery_date, coalesce(v.value_usd, CAST(0 AS DECIMAL(38, 2))) AS value,
           CASE WHEN o.picking_completed_when IS NOT NULL THEN greatest(o.order_date, CAST(o.picking_completed_when AS DATE)) END AS picked
    FROM {staged_order_view} o JOIN {order_value_in_currency} v ON v.order_id = o.order_id
), p AS (
    SELECT * FROM {fiscal_period_bounds} WHERE end_date IS NOT NULL
)
SELECT p.fiscal_year, p.fiscal_period_of_year, p.end_date,
       count(*) FILTER (WHERE o.order_date BETWEEN p.begin_date AND p.end_date) AS received_ct,
       count(*) FILTER (WHERE o.picked BETWEEN p.begin_date AND p.end_date) AS picked_ct,
       count(*) FILTER (WHERE o.order_date <= p.end_date AND (o.picked IS NULL OR o.picked > p.end_date)) AS open_ct,
       CAST(coalesce(sum(o.value) FILTER (WHERE o.order_date <= p.end_date AND (o.picked IS NULL OR o.picked > p.end_date)), 0) AS DECIMAL(38, 2)) AS open_value,
       count(*) FILTER (WHERE o.order_date <= p.end_date AND (o.picked IS NULL OR o.picked > p.end_date) AND o.expected_delivery_date <= p.end_date) AS overdue_ct,
       min(o.order_date) FILTER (WHERE o.order_date <= p.end_date AND (o.picked IS NULL OR o.picked > p.end_date)) AS oldest_order_date
FROM p LEFT JOIN orders o ON true GROUP BY p.fiscal_year, p.fiscal_period_of_year, p.begin_date, p.end_date
