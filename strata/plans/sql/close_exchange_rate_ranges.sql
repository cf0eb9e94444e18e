SELECT base_currency_code, target_currency_code, begin_date,
       CAST((SELECT min(b.begin_date) FROM exchange_rates b
             WHERE b.base_currency_code = r.base_currency_code AND b.target_currency_code = r.target_currency_code
               AND b.begin_date > r.begin_date) - 1 AS DATE) AS end_date,
       exchange_rate
FROM (SELECT DISTINCT base_currency_code, target_currency_code, begin_date, end_date, exchange_rate FROM exchange_rates) r
