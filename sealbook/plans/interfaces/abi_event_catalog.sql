-- uses: interface_entries
SELECT abi_id, entry_no, contract, entry_name AS event_name,
       concat(entry_name, '(', array_to_string(
           [trim(concat(CASE WHEN p.indexed THEN 'indexed ' END, p.type, ' ', p.name), ' ')
            FOR p IN inputs], ', '), ')') AS signature,
       len(inputs)::INT AS input_count, len([p FOR p IN inputs IF p.indexed])::INT AS indexed_count
FROM interface_entries
WHERE entry_type = 'event'
