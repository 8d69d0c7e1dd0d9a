-- uses: opened_commitments_all
WITH gaps AS (
    SELECT txnhash, count(*) AS commitments, max(blocknumber) AS latest_block,
           '0x' || regexp_replace(lower(trim(txnhash, ' ')), '^0x', '') AS clean
    FROM opened_commitments_all
    WHERE txnhash IS NOT NULL AND '0x' || txnhash NOT IN (SELECT hash FROM l1transactions)
    GROUP BY txnhash
)
SELECT txnhash, commitments, count(DISTINCT block_number) AS source_rows,
       CASE WHEN contains(txnhash, ',') THEN 'bundle'
            WHEN source_rows = 0 THEN 'not_on_l1'
            WHEN clean <> '0x' || txnhash THEN 'spelling'
            WHEN latest_block > (SELECT coalesce(max(block_number), 0) FROM l1transactions)
            THEN 'pending'
            ELSE 'missed' END AS reason
FROM gaps LEFT JOIN raw_txs ON chain = 'l1' AND hash = clean
GROUP BY txnhash, commitments, latest_block, clean
