-- uses: preconf_txs
SELECT grouping(day, committer, isslash)::INT AS rolled_up, day, committer, isslash,
       count(*) AS preconfs, count(DISTINCT hash) AS transactions,
       count(DISTINCT bidder) AS bidders, coalesce(sum(bid), 0) AS bid_wei
FROM (SELECT *, date::DATE AS day FROM preconf_txs)
GROUP BY CUBE (day, committer, isslash)
HAVING count(*) > 0
