-- uses: newly_stored_logs, opening_logs, all_openings
WITH sealed AS (
    SELECT commitmentindex, committer, commitmentdigest FROM unopenedcommitmentstored
    UNION ALL
    SELECT param['commitmentindex'], param['committer'], param['commitmentdigest']
    FROM newly_stored_logs WHERE table_name = 'unopenedcommitmentstored'
), settled AS (
    SELECT commitmentindex, isslash FROM commitmentprocessed
    UNION ALL
    SELECT param['commitmentindex'], param['isslash']::BOOLEAN
    FROM newly_stored_logs WHERE table_name = 'commitmentprocessed'
), opened AS (
    FROM (FROM all_openings
          UNION ALL BY NAME
          FROM opening_logs SEMI JOIN newly_stored_logs USING (table_name, block_number, log_index))
    QUALIFY row_number() OVER (
        PARTITION BY commitmentindex, txnhash
        ORDER BY blocknumber DESC NULLS FIRST, version DESC, block_number DESC, hash DESC) = 1
), l1 AS (
    FROM l1transactions
    UNION ALL
    SELECT DISTINCT block_number, hash, timestamp, extra_data
    FROM raw_txs ANTI JOIN l1transactions USING (block_number, hash)
    WHERE chain = 'l1' AND hash IN (
        SELECT '0x' || regexp_replace(txnhash, '^0x', '') FROM opened
        WHERE blocknumber > (SELECT coalesce(max(block_number), 0) FROM l1transactions))
)
SELECT s.commitmentindex, s.committer, s.commitmentdigest, '0x' || o.txnhash AS txnhash,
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
FROM sealed s
JOIN opened o USING (commitmentindex)
JOIN settled p USING (commitmentindex)
JOIN l1 l ON l.hash = '0x' || o.txnhash
