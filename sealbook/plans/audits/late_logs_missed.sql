-- uses: configured_logs
SELECT chain, block_number, log_index, event_name, seen AS seen_at, mark,
       mark - block_number AS blocks_behind
FROM (SELECT *, make_timestamp(epoch_us(seen_at)) AS seen,
             max(block_number) OVER (
                 PARTITION BY event_name ORDER BY time_bucket(INTERVAL 30 SECONDS, seen)
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS mark
      FROM configured_logs)
WHERE block_number <= mark
