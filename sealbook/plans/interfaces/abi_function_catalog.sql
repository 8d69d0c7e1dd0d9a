-- uses: interface_entries
SELECT abi_id, entry_no, contract, entry_name AS function_name,
       concat(entry_name, '(', array_to_string([p.type FOR p IN inputs], ','), ')') AS signature,
       concat(array_to_string([coalesce(p.name, '') FOR p IN inputs], ',')) AS input_names,
       concat(array_to_string([coalesce(p.name, '') FOR p IN outputs], ',')) AS output_names,
       concat(array_to_string([p.type FOR p IN outputs], ',')) AS output_types,
       state_mutability
FROM interface_entries
WHERE entry_type = 'function'
