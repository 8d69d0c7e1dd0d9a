WITH asked AS (
    SELECT CASE WHEN starts_with(txnhash, '0x') THEN txnhash ELSE '0x' || txnhash END AS lookup_hash,
           count(*) AS openings, min(block_number) AS asked_block
    FROM (SELECT DISTINCT block_number, hash, txnhash FROM openedcommitmentstored
          UNION ALL
          SELECT DISTINCT block_number, hash, txnhash FROM openedcommitmentstoredv2)
    WHERE txnhash IS NOT NULL
    GROUP BY lookup_hash
)
SELECT asked.*, count(DISTINCT t.block_number) AS l1_rows, max(t.block_number) AS l1_block,
       CASE WHEN l1_rows = 0 THEN 'awaited' ELSE 'found' END AS status
FROM asked LEFT JOIN (FROM raw_txs WHERE chain = 'l1') t ON t.hash = lookup_hash
WHERE lookup_hash NOT IN (SELECT hash FROM l1transactions)
GROUP BY lookup_hash, openings, asked_block
