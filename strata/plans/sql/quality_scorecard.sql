SELECT s.rule_key, s.batch_key, r.scope, r.type, s.execution_result, s.return_value AS value,
       r.target_value, s.return_value - r.target_value AS target_variance,
       CASE WHEN s.return_value = r.target_value THEN CAST(0 AS DECIMAL(24, 4))
            WHEN r.target_value > 0 THEN CAST(round(CAST(s.return_value - r.target_value AS DECIMAL(20, 0)) / r.target_value, 4) AS DECIMAL(24, 4)) END AS target_ratio,
       CASE WHEN s.return_value > r.target_value THEN 1 ELSE 0 END AS target_exceeded,
       r.threshold_value, s.return_value - r.threshold_value AS threshold_variance,
       CASE WHEN s.return_value = r.threshold_value THEN CAST(0 AS DECIMAL(24, 4))
            WHEN r.threshold_value > 0 THEN CAST(round(CAST(s.return_value - r.threshold_value AS DECIMAL(20, 0)) / r.threshold_value, 4) AS DECIMAL(24, 4)) END AS threshold_ratio,
       CASE WHEN s.return_value > r.threshold_value THEN 1 ELSE 0 END AS threshold_exceeded
FROM dq_results s JOIN dq_rules r ON r.rule_key = s.rule_key
