-- uses: stake_records
WITH marked AS (
    SELECT *, staker IS DISTINCT FROM lag(staker) OVER (
                  PARTITION BY valblspubkey ORDER BY block_number, registry) AS begins
    FROM stake_records
), numbered AS (
    SELECT *, (sum(begins::INT) OVER (
                  PARTITION BY valblspubkey ORDER BY block_number, registry))::INT AS period_no
    FROM marked
)
SELECT valblspubkey, period_no, staker, min(block_number) AS from_block,
       lead(min(block_number)) OVER (PARTITION BY valblspubkey ORDER BY period_no) AS to_block,
       count(*) AS records
FROM numbered
GROUP BY valblspubkey, period_no, staker
