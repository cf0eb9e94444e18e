SELECT * EXCLUDE (reasons), len(reasons) = 0 AS valid, reasons FROM (
    SELECT l.*, list_sort(list_filter([
        CASE WHEN order_line_id IS NULL OR order_id IS NULL OR stock_item_id IS NULL OR description IS NULL
                  OR package_type_id IS NULL OR quantity IS NULL OR tax_rate IS NULL OR picked_quantity IS NULL
                  OR last_edited_by IS NULL OR last_edited_when IS NULL THEN 'required' END,
        CASE WHEN length(description) > 100 THEN 'length' END], lambda x: x IS NOT NULL)) AS reasons
    FROM order_line_log l
)
