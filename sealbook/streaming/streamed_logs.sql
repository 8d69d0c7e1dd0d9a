-- uses: decoded_logs
-- The logs that the streaming event loader stores.
FROM decoded_logs
WHERE fault IS NULL AND block_number > start_block AND row_key IS NOT NULL
QUALIFY log_index = min(log_index) OVER (PARTITION BY table_name, block_number, row_key)
