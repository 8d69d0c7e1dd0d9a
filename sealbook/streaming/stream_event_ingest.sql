-- uses: streamed_logs
SELECT table_name, block_number, row_key, log_index, from_addr, timestamp,
       floor(block_number / 100000)::BIGINT AS block_bucket, params
FROM streamed_logs
LEFT JOIN (SELECT DISTINCT * FROM raw_txs) USING (chain, block_number, hash)
