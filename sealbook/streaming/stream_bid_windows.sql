-- uses: all_openings
SELECT epoch_ms((dispatchtimestamp::BIGINT // 900000 - back) * 900000) AS window_start,
       count(*) AS openings, count(*) FILTER (version = 2) AS v2_openings,
       coalesce(sum(bid), 0) AS bid_wei, max(bid) AS max_bid
FROM (SELECT *, unnest(range(4)) AS back
      FROM all_openings
      WHERE dispatchtimestamp >= 0 AND dispatchtimestamp < epoch_ms(TIMESTAMP '9999-01-01'))
GROUP BY ALL
