-- Each entry of each valid interface. A document without entries has one row of nulls.
WITH documents AS (
    SELECT abi_id, contract,
           CASE WHEN json_valid(abi) THEN CASE WHEN json_type(abi) = 'ARRAY' THEN from_json(abi,
               '[{"type": "VARCHAR", "name": "VARCHAR", "stateMutability": "VARCHAR",
                  "inputs": [{"name": "VARCHAR", "type": "VARCHAR", "indexed": "BOOLEAN"}],
                  "outputs": [{"name": "VARCHAR", "type": "VARCHAR"}]}]') END END AS entries
    FROM contract_abis
), listed AS (
    SELECT abi_id, contract, len(entries) AS size, entries,
           unnest(range(greatest(len(entries), 1)))::INT AS entry_no
    FROM documents
    WHERE entries IS NOT NULL
), opened AS (
    SELECT abi_id, contract, size, entry_no, entries[entry_no + 1] AS entry FROM listed
)
SELECT abi_id, contract, entry_no, entry.type AS entry_type, entry.name AS entry_name,
       coalesce(entry.inputs, []) AS inputs, coalesce(entry.outputs, []) AS outputs,
       coalesce(entry.stateMutability, '') AS state_mutability
FROM opened
QUALIFY size = 0 OR bool_and(
    entry_type IS NOT NULL AND (entry_type NOT IN ('event', 'function') OR (
        entry_name IS NOT NULL
        AND len([p FOR p IN coalesce(entry.inputs, []) IF p.type IS NULL]) = 0
        AND (entry_type = 'event'
             OR len([p FOR p IN coalesce(entry.outputs, []) IF p.type IS NULL]) = 0)))
) OVER (PARTITION BY abi_id)
