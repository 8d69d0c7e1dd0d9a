-- uses: all_openings
SELECT commitmentindex, txnhash, blocknumber, bidder, bid,
       decaystarttimestamp, decayendtimestamp, dispatchtimestamp
FROM all_openings
QUALIFY row_number() OVER (
    PARTITION BY commitmentindex, txnhash
    ORDER BY blocknumber DESC NULLS FIRST, version DESC, block_number DESC, hash DESC) = 1
