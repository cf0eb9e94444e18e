SELECT customer_uid, entity_key, version_key, customer_legal_name, parent_organization_name, customer_nbr, risk_score_val
FROM {part_customer_settled}
WHERE version_batch_key <= (SELECT DISTINCT process_batch_key FROM customer_snapshots ORDER BY 1 LIMIT 1 OFFSET 3)
  AND (end_version_batch_key IS NULL
       OR end_version_batch_key >= (SELECT DISTINCT process_batch_key FROM customer_snapshots ORDER BY 1 LIMIT 1 OFFSET 3))
  AND NOT source_delete_ind
