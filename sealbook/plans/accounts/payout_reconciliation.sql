-- uses: decoded_logs
SELECT param['commitmentindex'] AS commitmentindex,
       last(param['isslash']::BOOLEAN ORDER BY block_number, log_index)
           FILTER (event_name = 'CommitmentProcessed') AS isslash,
       max(coalesce(param['bid'], param['bidamt'])::DECIMAL(20, 0))
           FILTER (event_name LIKE 'OpenedCommitmentStored%') AS max_bid,
       count(*) FILTER (event_name = 'BidPaid') AS payments,
       count(*) FILTER (event_name = 'ProviderPenalized') AS penalties,
       coalesce(sum(param['amount']::DECIMAL(38, 0)) FILTER (event_name = 'BidPaid'), 0) AS paid_wei,
       CASE WHEN isslash AND payments > 0 THEN 'paid_though_slashed'
            WHEN isslash AND penalties = 0 THEN 'no_penalty'
            WHEN NOT isslash AND payments = 0 THEN 'unpaid'
            WHEN payments > 1 THEN 'paid_twice'
            WHEN max_bid IS NULL THEN 'no_opening'
            WHEN paid_wei > max_bid THEN 'overpaid'
            ELSE 'ok' END AS finding
FROM decoded_logs
WHERE fault IS NULL
GROUP BY commitmentindex
HAVING bool_or(event_name = 'CommitmentProcessed')
