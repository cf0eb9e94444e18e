WITH periods AS (
    SELECT * FROM {fiscal_period_bounds}
), totals AS (
    SELECT m.master_customer_uid, p.fiscal_year, count(DISTINCT l.order_id) AS order_ct,
           CAST(coalesce(sum(l.quantity * l.unit_price), 0) AS DECIMAL(38, 2)) AS revenue
    FROM {staged_order_line_view} l JOIN {staged_order_view} o ON o.order_id = l.order_id
    JOIN periods p ON o.order_date BETWEEN p.begin_date AND p.end_date
    JOIN {resolve_bill_to_master} m ON m.order_id = l.order_id
    GROUP BY m.master_customer_uid, p.fiscal_year
)
SELECT t.master_customer_uid, t.fiscal_year, coalesce(c.entity_key, 0) AS customer_key, c.customer_legal_name, t.order_ct, t.revenue,
       b.revenue AS prior_revenue,
       CASE WHEN b.revenue <> 0 THEN round(CAST(t.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE), 4) END AS change_ratio,
       rank() OVER (PARTITION BY t.fiscal_year ORDER BY t.revenue DESC) AS revenue_rank
FROM totals t
LEFT JOIN totals b ON b.master_customer_uid = t.master_customer_uid AND b.fiscal_year = t.fiscal_year - 1
LEFT JOIN {customer_latest_view} c ON c.customer_uid = t.master_customer_uid
