SELECT DISTINCT chain, block_number, log_index, hash, topic0,
       make_timestamp(epoch_us(seen_at)) AS seen_at
FROM raw_logs
