-- uses: all_openings
WITH RECURSIVE reached(address, hops, nearest_committer) USING KEY (address) AS (
    SELECT DISTINCT committer, 0, committer
    FROM unopenedcommitmentstored
    WHERE committer IS NOT NULL
    UNION ALL
    SELECT to_addr, min(hops) + 1, min(nearest_committer)
    FROM reached JOIN raw_txs ON from_addr = address
    WHERE chain = 'l1' AND value_wei > 0 AND to_addr IS NOT NULL
      AND to_addr NOT IN (SELECT address FROM recurring.reached)
    GROUP BY to_addr
)
SELECT bidder, hops, nearest_committer
FROM (SELECT DISTINCT bidder FROM all_openings WHERE bidder IS NOT NULL)
LEFT JOIN reached ON address = bidder
