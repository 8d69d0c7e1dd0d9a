-- uses: preconf_txs
SELECT committer, count(*) AS preconfs, count(DISTINCT bidder) AS bidders,
       count(*) FILTER (isslash) AS slashed, slashed / nullif(count(isslash), 0) AS slash_rate,
       coalesce(sum(bid_eth), 0) AS bid_eth,
       coalesce(sum(decayed_bid_eth) FILTER (NOT isslash), 0) AS unslashed_decayed_eth,
       count(*) / sum(count(*)) OVER () AS share, rank() OVER (ORDER BY count(*) DESC) AS volume_rank
FROM preconf_txs
GROUP BY committer
