-- uses: abi_event_catalog, abi_function_catalog
WITH documents AS (
    SELECT abi_id, list(member ORDER BY member) AS members
    FROM (SELECT abi_id, 'event ' || signature AS member FROM abi_event_catalog
          UNION
          SELECT abi_id, 'function ' || signature FROM abi_function_catalog)
    GROUP BY abi_id
), held AS (
    SELECT min(abi_id) AS abi_id, len(members) AS size, unnest(members) AS member
    FROM documents
    GROUP BY members
)
SELECT a.abi_id AS abi_id_a, b.abi_id AS abi_id_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM held a JOIN held b ON a.member = b.member AND a.abi_id < b.abi_id
GROUP BY a.abi_id, b.abi_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
