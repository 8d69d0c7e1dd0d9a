-- uses: abi_event_catalog, event_parameters
SELECT abi_id, entry_no, event_name, signature,
       coalesce(string_agg(name || '=' || last_type, ',' ORDER BY first_place), '')
           AS column_mapping
FROM abi_event_catalog
LEFT JOIN (SELECT abi_id, entry_no, name, min(place) AS first_place,
                  arg_max(mapped_type, place) AS last_type
           FROM event_parameters
           WHERE NOT is_indexed AND name <> '' AND declared_type <> ''
           GROUP BY ALL) USING (abi_id, entry_no)
GROUP BY ALL
