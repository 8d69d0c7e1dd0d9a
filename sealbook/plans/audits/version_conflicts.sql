-- uses: all_openings
WITH best AS (
    FROM all_openings
    QUALIFY row_number() OVER (
        PARTITION BY version, commitmentindex, txnhash
        ORDER BY blocknumber DESC NULLS FIRST, block_number DESC, hash DESC) = 1
)
SELECT commitmentindex, txnhash,
       concat_ws(',',
           CASE WHEN a.blocknumber IS DISTINCT FROM b.blocknumber THEN 'blocknumber' END,
           CASE WHEN a.bidder IS DISTINCT FROM b.bidder THEN 'bidder' END,
           CASE WHEN a.bid IS DISTINCT FROM b.bid THEN 'bid' END,
           CASE WHEN a.decaystarttimestamp IS DISTINCT FROM b.decaystarttimestamp
                THEN 'decaystarttimestamp' END,
           CASE WHEN a.decayendtimestamp IS DISTINCT FROM b.decayendtimestamp
                THEN 'decayendtimestamp' END,
           CASE WHEN a.dispatchtimestamp IS DISTINCT FROM b.dispatchtimestamp
                THEN 'dispatchtimestamp' END) AS differing,
       a.bid AS v1_bid, b.bid AS v2_bid,
       CASE WHEN a.blocknumber > b.blocknumber
              OR (a.blocknumber IS NULL AND b.blocknumber IS NOT NULL) THEN 1 ELSE 2 END AS winner
FROM best a JOIN best b USING (commitmentindex, txnhash)
WHERE a.version = 1 AND b.version = 2 AND differing <> ''
