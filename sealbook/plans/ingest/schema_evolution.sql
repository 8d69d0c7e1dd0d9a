-- uses: batch_fields, validate_event_batches
WITH typed AS (
    SELECT batch_id, row_no, table_name, column_name,
           CASE WHEN column_name = 'block_number' THEN 'bigint'
                WHEN column_name IN ('hash', 'valblspubkey') THEN 'string'
                WHEN dtype = 'Datetime' THEN 'timestamp'
                WHEN dtype = 'Int64' THEN 'bigint'
                WHEN dtype = 'Float64' THEN 'double'
                WHEN dtype = 'Boolean' THEN 'boolean'
                WHEN dtype = 'UInt64' THEN 'decimal(20,0)'
                ELSE 'string' END AS own_type,
           first(own_type) OVER (PARTITION BY table_name, column_name ORDER BY batch_id, row_no)
               AS storage_type,
           min(batch_id) OVER (PARTITION BY table_name) AS founding_batch
    FROM batch_fields JOIN validate_event_batches USING (batch_id, table_name)
    WHERE status = 'ok'
)
SELECT table_name, column_name, storage_type, min(batch_id) AS first_batch_id,
       min(batch_id) > min(founding_batch) AS added_later, count(DISTINCT batch_id) AS batches,
       count(DISTINCT batch_id) FILTER (own_type <> storage_type) AS drifted_batches
FROM typed
GROUP BY ALL
