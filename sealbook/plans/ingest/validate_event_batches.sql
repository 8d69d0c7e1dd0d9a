-- uses: batch_rows
SELECT batch_id, table_name,
       coalesce(['bad_names', 'missing_key', 'null_key', 'bad_block'][min(fault_rank)], 'ok')
           AS status,
       count(*) AS batch_rows, count(fault_rank) AS bad_rows
FROM batch_rows
GROUP BY ALL
