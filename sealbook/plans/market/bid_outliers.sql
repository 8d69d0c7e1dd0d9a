-- uses: opened_commitments_all
SELECT commitmentindex, txnhash, bidder, bid,
       list_sort(history)[(len(history) + 1) // 2] AS usual_bid, len(history)::INT AS history_rows
FROM (SELECT *, list(bid) OVER (
                    PARTITION BY bidder ORDER BY dispatchtimestamp, commitmentindex, txnhash
                    ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS history
      FROM opened_commitments_all
      WHERE commitmentindex IS NOT NULL AND txnhash IS NOT NULL AND bidder IS NOT NULL
        AND dispatchtimestamp IS NOT NULL AND bid > 0)
WHERE history_rows >= 5 AND bid > 10 * usual_bid
