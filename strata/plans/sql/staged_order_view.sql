SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC, process_batch_key DESC, customer_id DESC NULLS LAST, salesperson_person_id DESC NULLS LAST, picked_by_person_id DESC NULLS LAST, contact_person_id DESC NULLS LAST, backorder_order_id DESC NULLS LAST, order_date DESC NULLS LAST, expected_delivery_date DESC NULLS LAST, customer_purchase_order_number DESC NULLS LAST, is_undersupply_backordered DESC NULLS LAST, comments DESC NULLS LAST, delivery_instructions DESC NULLS LAST, internal_comments DESC NULLS LAST, picking_completed_when DESC NULLS LAST, last_edited_by DESC NULLS LAST) AS rn
    FROM order_log) WHERE rn = 1
