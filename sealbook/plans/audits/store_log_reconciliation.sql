-- uses: decoded_logs, stored_keys
WITH logged AS (
    SELECT table_name, block_number, row_key
    FROM decoded_logs WHERE fault IS NULL AND row_key IS NOT NULL
), kept AS (
    FROM stored_keys WHERE table_name <> 'l1transactions'
)
SELECT *
FROM (SELECT *, 'only_in_logs' AS side FROM (FROM logged EXCEPT FROM kept)
      UNION ALL
      SELECT *, 'only_in_store' FROM (FROM kept EXCEPT FROM logged)) lone
WHERE block_number >= (SELECT min(block_number) FROM logged WHERE table_name = lone.table_name)
  AND block_number <= (SELECT max(block_number) FROM kept WHERE table_name = lone.table_name)
