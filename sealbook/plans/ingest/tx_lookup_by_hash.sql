-- uses: all_openings
SELECT DISTINCT * EXCLUDE (chain)
FROM raw_txs
WHERE chain = 'l1' AND hash IN (SELECT '0x' || regexp_replace(txnhash, '^0x', '') FROM all_openings)
