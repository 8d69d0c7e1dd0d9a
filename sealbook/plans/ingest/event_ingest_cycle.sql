-- uses: decoded_logs, event_marks, newly_stored_logs, stored_keys
WITH seen AS (
    SELECT m.table_name, m.chain, old_mark, count(fault) AS malformed,
           count(log_index) - count(fault) AS fetched,
           CASE WHEN fetched = 0 THEN 'empty'
                WHEN bool_or(fault IS NULL AND row_key IS NULL) THEN 'rejected'
                ELSE 'written' END AS status
    FROM event_marks m
    LEFT JOIN decoded_logs l ON l.table_name = m.table_name AND block_number > above
    GROUP BY m.table_name, m.chain, old_mark
), afterwards AS (
    SELECT table_name, block_number, NULL AS added
    FROM stored_keys WHERE table_name <> 'l1transactions'
    UNION ALL
    SELECT table_name, block_number, 1 FROM newly_stored_logs
)
SELECT seen.*, count(added) AS inserted, count(block_number) AS stored_rows,
       coalesce(max(block_number), 0) AS new_mark
FROM seen LEFT JOIN afterwards USING (table_name)
GROUP BY ALL
