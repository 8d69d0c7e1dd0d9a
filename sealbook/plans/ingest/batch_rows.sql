-- uses: batch_fields
-- Each fetched row with its key and the rank of its gravest fault.
WITH fetched AS (
    SELECT batch_id, row_no, lower(trim(event_name, ' ')) AS table_name, len(fields) AS size,
           CASE WHEN table_name IN ('staked', 'staked_old') THEN 'valblspubkey' ELSE 'hash' END
               AS key_name
    FROM event_batches
)
SELECT batch_id, row_no, table_name, count(val)::INT AS filled_fields,
       max(val) FILTER (column_name = 'block_number') AS block_text,
       try_cast(block_text AS BIGINT) AS block_number,
       max(val) FILTER (column_name = key_name) AS row_key,
       CASE WHEN count(DISTINCT column_name) <> size THEN 1
            WHEN count(*) FILTER (column_name IN ('block_number', key_name)) < 2 THEN 2
            WHEN block_text IS NULL OR row_key IS NULL THEN 3
            WHEN NOT regexp_full_match(block_text, '[0-9]+') OR block_number IS NULL THEN 4
       END AS fault_rank
FROM fetched LEFT JOIN batch_fields USING (batch_id, row_no, table_name)
GROUP BY batch_id, row_no, table_name, size
