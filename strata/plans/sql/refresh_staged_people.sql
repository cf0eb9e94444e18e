SELECT p.*, (SELECT max(process_batch_key) FROM process_runs WHERE process_uid = 'extract.people') AS process_batch_key
FROM people p
