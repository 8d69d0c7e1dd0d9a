-- uses: decoded_logs, event_marks
SELECT table_name, block_number, log_index, hash, params
FROM decoded_logs JOIN event_marks USING (table_name)
WHERE fault IS NULL AND block_number > above
