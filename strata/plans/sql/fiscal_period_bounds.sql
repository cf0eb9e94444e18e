SELECT * FROM {part_fiscal_bounds}
