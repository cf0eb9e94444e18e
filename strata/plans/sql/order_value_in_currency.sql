WITH v AS (
    SELECT order_id, CAST(sum(quantity * unit_price) AS DECIMAL(38, 2)) AS value_usd
    FROM {staged_order_line_view} WHERE unit_price IS NOT NULL GROUP BY order_id
), r AS (
    SELECT * FROM ({close_exchange_rate_ranges}) WHERE base_currency_code = 'USD' AND target_currency_code = 'EUR'
), m AS (
    SELECT o.order_id, o.order_date, v.value_usd,
           (SELECT max(r.exchange_rate) FROM r WHERE r.begin_date <= o.order_date
              AND (r.end_date IS NULL OR o.order_date <= r.end_date)) AS eur_rate
    FROM {staged_order_view} o LEFT JOIN v ON v.order_id = o.order_id
)
SELECT order_id, order_date, value_usd, eur_rate, CAST(round(value_usd * eur_rate, 2) AS DECIMAL(38, 2)) AS value_eur FROM m
