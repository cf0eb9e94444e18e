WITH r AS (SELECT DISTINCT * FROM exchange_rates),
e AS (SELECT *, coalesce(end_date, DATE '2999-12-31') AS e FROM r)
SELECT a.base_currency_code, a.target_currency_code, a.begin_date AS a_begin_date, a.exchange_rate AS a_exchange_rate,
       b.begin_date AS b_begin_date, b.exchange_rate AS b_exchange_rate
FROM e a JOIN e b ON a.base_currency_code = b.base_currency_code AND a.target_currency_code = b.target_currency_code
 AND (a.begin_date, a.end_date, a.exchange_rate) IS DISTINCT FROM (b.begin_date, b.end_date, b.exchange_rate)
WHERE (a.begin_date >= b.begin_date AND a.begin_date < b.e) OR (a.e > b.begin_date AND a.e <= b.e)
