SELECT chain, block_number, log_index, l.hash, t.hash IS NOT NULL AS tx_found,
       from_addr, to_addr, value_wei, timestamp, extra_data
FROM (SELECT DISTINCT * FROM raw_logs) l
LEFT JOIN (SELECT DISTINCT * FROM raw_txs) t USING (chain, block_number, hash)
