SELECT rule_key, CAST(5000 AS BIGINT) AS batch_key, 'Successful' AS execution_result,
       CASE rule_key
           WHEN 19 THEN (SELECT count(*) FROM order_line_log WHERE unit_price IS NULL)
           WHEN 20 THEN (SELECT count(*) FROM customer_snapshots WHERE standard_discount_percentage < 0)
           WHEN 21 THEN (SELECT count(*) FROM order_log WHERE expected_delivery_date < order_date)
           WHEN 22 THEN (SELECT count(*) FROM people WHERE full_name <> trim(full_name))
       END AS return_value,
       CAST(NULL AS VARCHAR) AS error_message
FROM dq_rules
WHERE coalesce(active_ind, false) AND lower(coalesce(tag_list, '')) LIKE '%custom%' AND type = 'sql'
