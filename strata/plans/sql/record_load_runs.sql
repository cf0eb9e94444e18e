WITH newest AS (
    SELECT * FROM company_regions WHERE process_batch_key = (SELECT max(process_batch_key) FROM company_regions)
), compared AS (
    SELECT 'load.source' AS process_uid, source_code AS uid, 1 AS values FROM newest GROUP BY ALL
    UNION ALL SELECT 'load.company', company_name || '||' || source_code, 1 FROM newest GROUP BY ALL
    UNION ALL SELECT 'load.region', region_name || '||' || source_code, count(DISTINCT company_name) FROM newest
              WHERE region_name IS NOT NULL GROUP BY region_name, source_code
), versions AS (
    SELECT 'load.source' AS process_uid, source_uid AS uid, version_key, version_batch_key, source_delete_ind FROM {load_source_history}
    UNION ALL SELECT 'load.company', company_uid, version_key, version_batch_key, source_delete_ind FROM {load_company_history}
    UNION ALL SELECT 'load.region', region_uid, version_key, version_batch_key, source_delete_ind FROM {load_region_history}
), kinds AS (
    SELECT *, CASE WHEN source_delete_ind THEN 'delete'
                   WHEN coalesce(lag(source_delete_ind) OVER (PARTITION BY process_uid, uid ORDER BY version_key), true) THEN 'insert'
                   ELSE 'update' END AS kind
    FROM versions
), written AS (
    SELECT process_uid, count(*) FILTER (kind = 'insert') AS inserted, count(*) FILTER (kind = 'update') AS updated,
           count(*) FILTER (kind = 'delete') AS deleted
    FROM kinds WHERE version_batch_key = (SELECT max(process_batch_key) FROM newest) GROUP BY ALL
), counts AS (
    SELECT 1 AS n, 'extract.people' AS process_uid, count(*) AS source, count(*) AS inserted, 0 AS updated, 0 AS deleted, 0 AS skipped FROM people
    UNION ALL
    SELECT CASE c.process_uid WHEN 'load.source' THEN 2 WHEN 'load.company' THEN 3 ELSE 4 END, c.process_uid,
           count(*) FILTER (c.values = 1), coalesce(max(w.inserted), 0), coalesce(max(w.updated), 0), coalesce(max(w.deleted), 0), count(*) FILTER (c.values > 1)
    FROM compared c LEFT JOIN written w USING (process_uid) GROUP BY c.process_uid
    UNION ALL SELECT 5, 'mart.customer', count(*), count(*), 0, 0, 0 FROM {refresh_customer_dimension}
    UNION ALL SELECT 6, 'mart.sales_order', count(*), count(*), 0, 0, 0 FROM {refresh_order_fact}
)
SELECT (SELECT max(process_batch_key) FROM process_runs) + n AS process_batch_key, process_uid, 'Primary' AS channel_uid,
       CASE WHEN skipped > 0 THEN 'Completed With Exceptions' ELSE 'Completed' END AS status, CAST(1 AS SMALLINT) AS completed_ind,
       source AS source_record_ct, inserted AS inserted_record_ct, updated AS updated_record_ct, deleted AS deleted_record_ct,
       source - inserted - updated AS unprocessed_record_ct, skipped AS exception_record_ct
FROM counts
