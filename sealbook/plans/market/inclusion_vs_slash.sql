-- uses: opened_commitments_all
SELECT committer,
       CASE sign(delay) WHEN 0 THEN 'on_target' WHEN 1 THEN 'late' WHEN -1 THEN 'early'
                        ELSE 'unknown' END AS timing,
       count(*) AS preconfs, count(*) FILTER (isslash) AS slashed,
       count(*) FILTER (NOT isslash) AS unslashed, min(delay) AS min_delay, max(delay) AS max_delay
FROM (SELECT committer, isslash, (l.block_number - o.blocknumber)::DECIMAL(38, 0) AS delay
      FROM unopenedcommitmentstored
      JOIN opened_commitments_all o USING (commitmentindex)
      JOIN commitmentprocessed USING (commitmentindex)
      JOIN l1transactions l ON l.hash = '0x' || o.txnhash)
GROUP BY ALL
