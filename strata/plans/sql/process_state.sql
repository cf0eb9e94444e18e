SELECT * FROM {part_process_state}
