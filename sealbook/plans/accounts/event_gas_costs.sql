-- uses: configured_logs
SELECT event_name, from_addr, count(*) AS events,
       count(DISTINCT (block_number, hash)) AS transactions,
       count(*) - count(share) AS unpriced_events, coalesce(sum(share), 0) / 1e18 AS fee_eth
FROM (SELECT *, gas_used::HUGEINT * gas_price
                    / count(*) OVER (PARTITION BY chain, block_number, hash) AS share
      FROM configured_logs JOIN (SELECT DISTINCT * FROM raw_txs) USING (chain, block_number, hash))
GROUP BY ALL
