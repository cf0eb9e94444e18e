SELECT * FROM {part_sales_order_history}
