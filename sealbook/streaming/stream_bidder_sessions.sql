-- uses: all_openings
WITH gaps AS (
    SELECT bidder, bid, dispatchtimestamp::BIGINT AS ms,
           dispatchtimestamp - lag(dispatchtimestamp) OVER (
               PARTITION BY bidder ORDER BY dispatchtimestamp) AS gap
    FROM all_openings
    WHERE bidder IS NOT NULL
      AND dispatchtimestamp >= 0 AND dispatchtimestamp < epoch_ms(TIMESTAMP '9999-01-01')
)
SELECT bidder, epoch_ms(min(ms)) AS session_start, epoch_ms(max(ms)) AS session_end,
       count(*) AS openings, coalesce(sum(bid), 0) AS bid_wei
FROM (SELECT *, count(*) FILTER (gap > 300000) OVER (PARTITION BY bidder ORDER BY ms) AS session_no
      FROM gaps)
GROUP BY bidder, session_no
