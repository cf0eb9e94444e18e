SELECT entity_key, version_key, version_index, version_current_ind, customer_uid, customer_legal_name,
       parent_organization_name, customer_nbr, risk_score_val, source_uid, source_rev_dtm, source_rev_actor,
       source_delete_ind, version_dtm, version_batch_key
FROM {part_customer_settled}
WHERE version_current_ind
