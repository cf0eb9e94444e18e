SELECT * FROM {part_customer_history}
