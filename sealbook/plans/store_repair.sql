-- uses: decoded_logs, store_log_reconciliation
WITH events AS (
    SELECT table_name, block_number, row_key, timestamp, params, param['txnhash'] AS txnhash
    FROM store_log_reconciliation
    JOIN decoded_logs USING (table_name, block_number, row_key)
    LEFT JOIN (SELECT DISTINCT * FROM raw_txs) USING (chain, block_number, hash)
    WHERE side = 'only_in_logs' AND fault IS NULL
    QUALIFY log_index = min(log_index) OVER (PARTITION BY table_name, block_number, row_key)
), wanted AS (
    SELECT hash FROM l1transactions
    UNION
    SELECT CASE WHEN starts_with(txnhash, '0x') THEN txnhash ELSE '0x' || txnhash END
    FROM (SELECT txnhash FROM openedcommitmentstored
          UNION SELECT txnhash FROM openedcommitmentstoredv2
          UNION SELECT txnhash FROM events WHERE table_name LIKE 'openedcommitmentstored%')
), added AS (
    SELECT block_number, hash, timestamp
    FROM (SELECT DISTINCT ON (hash) * FROM raw_txs SEMI JOIN wanted USING (hash)
          WHERE chain = 'l1' ORDER BY hash, block_number DESC) latest
    WHERE NOT EXISTS (FROM l1transactions s
                      WHERE s.hash = latest.hash AND s.block_number >= latest.block_number)
)
SELECT table_name, block_number, row_key, 'add_event' AS action, timestamp, params FROM events
UNION ALL
SELECT 'l1transactions', block_number, hash, 'add_tx', timestamp, NULL FROM added
UNION ALL
SELECT 'l1transactions', block_number, hash, 'drop_tx', timestamp, NULL
FROM (SELECT block_number, hash, timestamp FROM l1transactions UNION ALL FROM added)
QUALIFY block_number < max(block_number) OVER (PARTITION BY hash)
