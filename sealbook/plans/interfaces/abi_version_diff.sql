-- uses: interface_entries, abi_event_catalog
WITH versions AS (
    SELECT *, lag(abi_id) OVER (PARTITION BY contract ORDER BY abi_id) AS previous_abi_id
    FROM (SELECT DISTINCT abi_id, contract FROM interface_entries)
), compared AS (
    SELECT v.abi_id, event_name, v.contract, previous_abi_id,
           string_agg(DISTINCT signature, ';' ORDER BY signature)
               FILTER (e.abi_id = previous_abi_id) AS old_signatures,
           string_agg(DISTINCT signature, ';' ORDER BY signature)
               FILTER (e.abi_id = v.abi_id) AS new_signatures
    FROM (SELECT *, unnest([abi_id, previous_abi_id]) AS either FROM versions) v
    JOIN abi_event_catalog e ON e.abi_id = either
    WHERE previous_abi_id IS NOT NULL
    GROUP BY ALL
)
SELECT abi_id, event_name, contract, previous_abi_id,
       CASE WHEN old_signatures IS NULL THEN 'added'
            WHEN new_signatures IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       old_signatures, new_signatures
FROM compared
WHERE old_signatures IS DISTINCT FROM new_signatures
