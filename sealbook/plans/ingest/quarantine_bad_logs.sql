-- uses: decoded_logs
SELECT chain, block_number, log_index, event_name, hash, coalesce(fault, 'null_hash') AS reason
FROM decoded_logs
WHERE fault IS NOT NULL OR hash IS NULL
