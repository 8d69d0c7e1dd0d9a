-- uses: write_event_batches, batch_fields
SELECT block_number, hash, commitmentindex, isslash, false AS is_new FROM commitmentprocessed
UNION ALL
SELECT w.block_number, row_key, max(val) FILTER (column_name = 'commitmentindex'),
       CASE max(val) FILTER (column_name = 'isslash') WHEN 'true' THEN true
                                                      WHEN 'false' THEN false END,
       true
FROM write_event_batches w
JOIN batch_fields USING (batch_id, row_no, table_name)
ANTI JOIN commitmentprocessed p ON p.block_number = w.block_number AND p.hash = row_key
WHERE table_name = 'commitmentprocessed'
GROUP BY w.block_number, row_key
