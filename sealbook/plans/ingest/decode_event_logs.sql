-- uses: decoded_logs, decoded_parameters
SELECT p.* EXCLUDE (fault_rank)
FROM decoded_parameters p
JOIN decoded_logs USING (chain, block_number, log_index, event_name)
WHERE fault IS NULL
