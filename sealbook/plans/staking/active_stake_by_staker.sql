-- uses: merge_staked_senders, decoded_logs
WITH latest AS (
    FROM (SELECT valblspubkey, msgsender, amount, block_number, 2 AS precedence, 0 AS log_index
          FROM merge_staked_senders
          UNION ALL
          SELECT param['valblspubkey'], param['msgsender'], param['amount']::DECIMAL(20, 0),
                 block_number, CASE table_name WHEN 'unstaked' THEN 3 ELSE 1 END, log_index
          FROM decoded_logs
          WHERE fault IS NULL AND table_name IN ('staked', 'unstaked'))
    QUALIFY row_number() OVER (
        PARTITION BY valblspubkey ORDER BY block_number DESC, precedence DESC, log_index DESC) = 1
)
SELECT msgsender AS staker, count(*) AS validators, coalesce(sum(amount), 0) AS stake_wei,
       count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER (ORDER BY count(*) DESC) / sum(count(*)) OVER () AS cumulative_share
FROM latest
WHERE precedence < 3
GROUP BY msgsender
