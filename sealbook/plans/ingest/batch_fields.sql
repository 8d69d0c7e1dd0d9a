-- Each field of each fetched row, with normalized names.
SELECT batch_id, row_no, lower(trim(event_name, ' ')) AS table_name,
       lower(trim(field.name, ' ')) AS column_name, field.dtype, field.val
FROM (SELECT *, unnest(fields) AS field FROM event_batches)
