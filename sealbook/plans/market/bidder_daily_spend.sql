-- uses: preconf_txs
SELECT *,
       sum(bid_wei) OVER (PARTITION BY bidder ORDER BY day
                          RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS week_wei,
       sum(bid_wei) OVER (PARTITION BY bidder ORDER BY day) AS total_wei
FROM (SELECT bidder, date::DATE AS day, count(*) AS preconfs, coalesce(sum(bid), 0) AS bid_wei,
             coalesce(sum(decayed_bid_eth), 0) AS decayed_bid_eth
      FROM preconf_txs
      WHERE bidder IS NOT NULL AND date IS NOT NULL
      GROUP BY ALL)
