-- uses: opened_commitments_all
SELECT blocknumber, count(*) AS commitments, count(DISTINCT bidder) AS bidders, sum(bid) AS bid_wei,
       top_bidder, max(bid) AS top_bid, max(bid) FILTER (bidder <> top_bidder) AS runner_up_bid
FROM (SELECT *, first(bidder) OVER (PARTITION BY blocknumber ORDER BY bid DESC, bidder) AS top_bidder
      FROM opened_commitments_all
      WHERE blocknumber IS NOT NULL AND bidder IS NOT NULL AND bid IS NOT NULL)
GROUP BY blocknumber, top_bidder
