SELECT committer, floor(p.block_number / 100000)::BIGINT AS block_bucket, count(*) AS settled,
       count(*) FILTER (isslash) AS slashed, slashed / settled AS slash_rate,
       max(p.block_number) FILTER (isslash) AS last_slash_block
FROM unopenedcommitmentstored JOIN commitmentprocessed p USING (commitmentindex)
GROUP BY committer, block_bucket
