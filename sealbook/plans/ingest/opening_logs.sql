-- uses: decoded_logs
-- The well-formed opening logs of both versions, as typed rows.
SELECT table_name, CASE table_name WHEN 'openedcommitmentstored' THEN 1 ELSE 2 END AS version,
       block_number, log_index, hash,
       param['commitmentindex'] AS commitmentindex, param['txnhash'] AS txnhash,
       param['blocknumber']::DECIMAL(20, 0) AS blocknumber, param['bidder'] AS bidder,
       coalesce(param['bidamt'], param['bid'])::DECIMAL(20, 0) AS bid,
       param['decaystarttimestamp']::DECIMAL(20, 0) AS decaystarttimestamp,
       param['decayendtimestamp']::DECIMAL(20, 0) AS decayendtimestamp,
       param['dispatchtimestamp']::DECIMAL(20, 0) AS dispatchtimestamp, param['note'] AS note
FROM decoded_logs
WHERE fault IS NULL AND table_name IN ('openedcommitmentstored', 'openedcommitmentstoredv2')
