-- uses: stream_event_ingest, event_marks
SELECT logs.*
FROM stream_event_ingest logs JOIN event_marks USING (table_name)
WHERE block_number > above
