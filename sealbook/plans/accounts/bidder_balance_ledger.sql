-- uses: decoded_logs
SELECT *, sum(delta_wei) OVER (PARTITION BY chain, bidder ORDER BY block_number, log_index)
              AS balance_wei
FROM (SELECT chain, block_number, log_index, param['bidder'] AS bidder, event_name,
             if(event_name = 'BidderDeposited', 1, -1) * param['amount']::DECIMAL(38, 0) AS delta_wei
      FROM decoded_logs
      WHERE fault IS NULL AND event_name IN ('BidderDeposited', 'BidderWithdrew', 'BidPaid'))
