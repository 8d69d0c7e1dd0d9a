-- uses: interface_entries
-- Each input of each event, with the numeric type that it maps to.
SELECT abi_id, entry_no, place, p.name, p.type AS declared_type,
       coalesce(p.indexed, false) AS is_indexed,
       CASE WHEN try_cast(regexp_extract(p.type, '^uint([0-9]+)$', 1) AS DOUBLE) <= 32 THEN 'uint32'
            WHEN try_cast(regexp_extract(p.type, '^int([0-9]+)$', 1) AS DOUBLE) <= 32 THEN 'int32'
            WHEN starts_with(p.type, 'int') THEN 'int64'
            WHEN starts_with(p.type, 'fixed') THEN 'float64'
            ELSE 'uint64' END AS mapped_type
FROM (SELECT abi_id, entry_no, unnest(inputs) AS p, generate_subscripts(inputs, 1) AS place
      FROM interface_entries
      WHERE entry_type = 'event')
