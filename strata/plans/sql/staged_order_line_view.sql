SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC, process_batch_key DESC, order_id DESC NULLS LAST, stock_item_id DESC NULLS LAST, description DESC NULLS LAST, package_type_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, tax_rate DESC NULLS LAST, picked_quantity DESC NULLS LAST, picking_completed_when DESC NULLS LAST, last_edited_by DESC NULLS LAST) AS rn
    FROM order_line_log) WHERE rn = 1
