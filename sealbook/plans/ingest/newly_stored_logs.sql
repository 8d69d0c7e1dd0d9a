-- uses: decoded_logs, event_marks
-- The logs that one cycle of the event loader appends to the stored tables.
SELECT l.*
FROM decoded_logs l JOIN event_marks USING (table_name)
WHERE fault IS NULL AND block_number > above
QUALIFY bool_and(row_key IS NOT NULL) OVER (PARTITION BY table_name)
    AND log_index = min(log_index) OVER (PARTITION BY table_name, block_number, row_key)
