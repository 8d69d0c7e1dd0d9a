-- uses: stored_keys
SELECT table_name, floor(block_number / 100000)::BIGINT AS block_bucket, count(*) AS row_count,
       count(DISTINCT block_number) AS blocks,
       min(block_number) AS min_block, max(block_number) AS max_block,
       max(max(block_number)) OVER (PARTITION BY table_name) AS table_mark
FROM stored_keys
GROUP BY table_name, block_bucket
