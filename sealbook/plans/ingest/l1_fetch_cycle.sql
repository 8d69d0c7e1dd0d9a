-- uses: pending_tx_hashes
SELECT block_number, hash, timestamp, extra_data, false AS is_new FROM l1transactions
UNION ALL
SELECT DISTINCT block_number, hash, timestamp, extra_data, true
FROM raw_txs ANTI JOIN l1transactions USING (block_number, hash)
WHERE chain = 'l1' AND hash IN (SELECT lookup_hash FROM pending_tx_hashes)
