-- uses: opened_commitments_all
SELECT *,
       (SELECT count(*) FROM l1transactions l WHERE l.hash = moved.hash) AS stored_rows,
       (SELECT count(*) FROM l1transactions l
        WHERE l.hash = moved.hash AND l.block_number < last_block) AS stale_rows,
       (SELECT count(*) FROM opened_commitments_all WHERE '0x' || txnhash = moved.hash)
           AS commitments
FROM (SELECT hash, count(DISTINCT block_number) AS blocks,
             min(block_number) AS first_block, max(block_number) AS last_block
      FROM raw_txs
      WHERE chain = 'l1'
      GROUP BY hash) moved
WHERE blocks > 1
