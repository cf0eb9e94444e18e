SELECT CAST(999 + row_number() OVER (ORDER BY c.b, c.customer_uid) AS BIGINT) AS version_key,
       c.customer_uid,
       CASE WHEN action = 'delete' THEN prev.customer_legal_name ELSE customer_legal_name END AS customer_legal_name,
       CASE WHEN action = 'delete' THEN prev.parent_organization_name ELSE parent_organization_name END AS parent_organization_name,
       CASE WHEN action = 'delete' THEN prev.customer_nbr ELSE customer_nbr END AS customer_nbr,
       CASE WHEN action = 'delete' THEN prev.risk_score_val ELSE risk_score_val END AS risk_score_val,
       CASE WHEN action = 'delete' THEN prev.source_uid ELSE source_uid END AS source_uid,
       CASE WHEN action = 'delete' THEN prev.source_rev_dtm ELSE source_rev_dtm END AS source_rev_dtm,
       CASE WHEN action = 'delete' THEN prev.source_rev_actor ELSE source_rev_actor END AS source_rev_actor,
       action = 'delete' AS source_delete_ind,
       r.initiate_dtm AS version_dtm,
       CAST(c.b AS BIGINT) AS version_batch_key
FROM {part_customer_events} c LEFT JOIN process_runs r ON r.process_batch_key = c.b
WHERE action IS NOT NULL
