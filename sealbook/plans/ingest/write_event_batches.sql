-- uses: batch_rows, validate_event_batches
SELECT table_name, block_number, row_key, batch_id, row_no, filled_fields
FROM batch_rows JOIN validate_event_batches USING (batch_id, table_name)
WHERE status = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY table_name, block_number, row_key ORDER BY batch_id, row_no) = 1
