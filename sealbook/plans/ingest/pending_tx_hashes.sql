-- uses: opened_commitments_all
SELECT commitmentindex, txnhash, blocknumber,
       CASE WHEN starts_with(txnhash, '0x') THEN txnhash ELSE '0x' || txnhash END AS lookup_hash,
       (SELECT coalesce(max(block_number), 0) FROM l1transactions) AS l1_mark
FROM opened_commitments_all
WHERE blocknumber > (SELECT coalesce(max(block_number), 0) FROM l1transactions)
