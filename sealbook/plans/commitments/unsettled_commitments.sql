-- uses: opened_commitments_all
SELECT commitmentindex, committer, txnhash, bidder,
       CASE WHEN dispatchtimestamp BETWEEN -62135596800000 AND 253402300799999
            THEN epoch_ms(dispatchtimestamp::BIGINT) END AS dispatched_at,
       bid::DOUBLE / 1e18 AS bid_eth,
       greatest((decayendtimestamp - decaystarttimestamp)::DOUBLE
                / nullif(decayendtimestamp - dispatchtimestamp, 0)::DOUBLE, 0) + 0
           AS decay_multiplier,
       decay_multiplier * bid_eth AS decayed_bid_eth
FROM unopenedcommitmentstored
JOIN opened_commitments_all USING (commitmentindex)
ANTI JOIN commitmentprocessed USING (commitmentindex)
