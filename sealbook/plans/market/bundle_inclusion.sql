-- uses: opened_commitments_all
WITH pieces AS (
    SELECT commitmentindex, txnhash, blocknumber,
           '0x' || regexp_replace(nullif(lower(trim(piece, ' ')), ''), '^0x', '') AS member
    FROM (SELECT *, unnest(string_split(txnhash, ',')) AS piece
          FROM opened_commitments_all
          WHERE contains(txnhash, ','))
)
SELECT commitmentindex, txnhash, count(DISTINCT member) AS members, count(DISTINCT hash) AS found,
       count(DISTINCT hash) FILTER (block_number = blocknumber) AS on_target,
       members > 0 AND members = on_target AS fulfilled
FROM pieces LEFT JOIN raw_txs ON chain = 'l1' AND hash = member
GROUP BY commitmentindex, txnhash
