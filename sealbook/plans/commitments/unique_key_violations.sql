-- uses: opened_commitments_all, preconf_txs
SELECT view_name, commitmentindex, second_key, count(*) AS row_count
FROM (SELECT 'opened_commitments_all' AS view_name, commitmentindex,
             blocknumber::VARCHAR AS second_key
      FROM opened_commitments_all
      UNION ALL
      SELECT 'preconf_txs', commitmentindex, hash FROM preconf_txs)
WHERE commitmentindex IS NOT NULL AND second_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
