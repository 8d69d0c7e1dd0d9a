-- uses: preconf_txs
SELECT (place - 1) // 1000 + 1 AS page_no, count(*) AS row_count,
       arg_min(commitmentindex, place) AS first_commitmentindex, arg_min(hash, place) AS first_hash,
       arg_max(commitmentindex, place) AS last_commitmentindex, arg_max(hash, place) AS last_hash
FROM (SELECT *, row_number() OVER (ORDER BY commitmentindex, hash) AS place FROM preconf_txs)
GROUP BY ALL
