SELECT lower(trim(event_name, ' ')) AS table_name,
       time_bucket(INTERVAL 30 SECONDS, make_timestamp(epoch_us(seen_at))) AS cycle_start, chain,
       count(*) AS fetched_rows, count(DISTINCT (block_number, log_index)) AS distinct_logs,
       min(block_number) AS min_block, max(block_number) AS max_block,
       max(max(block_number)) OVER (PARTITION BY table_name ORDER BY cycle_start) AS mark
FROM raw_logs JOIN event_configs USING (chain, topic0)
GROUP BY table_name, cycle_start, chain
