-- uses: opening_logs, event_marks
SELECT o.* EXCLUDE (table_name)
FROM opening_logs o JOIN event_marks USING (table_name)
WHERE block_number > above
