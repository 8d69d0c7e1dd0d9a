-- uses: opened_commitments_all
SELECT s.commitmentindex, s.committer, s.commitmentdigest, l.hash AS txnhash,
       p.isslash, o.blocknumber AS inc_block_number, l.hash, l.timestamp,
       l.extra_data AS builder_graffiti, o.bidder, o.bid,
       o.decaystarttimestamp, o.decayendtimestamp, o.dispatchtimestamp,
       o.bid::DOUBLE / 1e18 AS bid_eth,
       CASE WHEN l.timestamp BETWEEN -62135596800000 AND 253402300799999
            THEN epoch_ms(l.timestamp::BIGINT) END AS date,
       greatest((o.decayendtimestamp - o.decaystarttimestamp)::DOUBLE
                / nullif(o.decayendtimestamp - o.dispatchtimestamp, 0)::DOUBLE, 0) + 0
           AS decay_multiplier,
       decay_multiplier * bid_eth AS decayed_bid_eth
FROM unopenedcommitmentstored s
JOIN opened_commitments_all o USING (commitmentindex)
JOIN commitmentprocessed p USING (commitmentindex)
JOIN l1transactions l ON l.hash = '0x' || regexp_replace(lower(trim(o.txnhash, ' ')), '^0x', '')
WHERE l.hash <> '0x' || o.txnhash
