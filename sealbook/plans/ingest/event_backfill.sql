-- uses: decoded_logs
SELECT table_name, block_number, row_key, log_index, from_addr, timestamp,
       floor(block_number / 100000)::BIGINT AS block_bucket, params
FROM decoded_logs
LEFT JOIN (SELECT DISTINCT * FROM raw_txs) USING (chain, block_number, hash)
WHERE fault IS NULL AND block_number > start_block
QUALIFY bool_and(row_key IS NOT NULL) OVER (PARTITION BY table_name)
    AND log_index = min(log_index) OVER (PARTITION BY table_name, block_number, row_key)
