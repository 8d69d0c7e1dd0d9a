WITH RECURSIVE edges AS (
    SELECT from_addr, to_addr,
           sum(value_wei)::DOUBLE / (sum(sum(value_wei)) OVER (PARTITION BY from_addr))::DOUBLE
               AS share
    FROM (SELECT DISTINCT * FROM raw_txs)
    WHERE chain = 'l1' AND value_wei > 0 AND to_addr <> from_addr
    GROUP BY from_addr, to_addr
), nodes AS (
    SELECT address, count(*) OVER () AS size
    FROM (SELECT from_addr AS address FROM edges UNION SELECT to_addr FROM edges)
), scores(iteration, address, score) AS (
    SELECT 0, address, 1 / size FROM nodes
    UNION ALL
    SELECT iteration + 1, to_addr,
           0.15 / size + 0.85 * (inflow + (1 - sum(inflow) OVER ()) / size)
    FROM (SELECT iteration, to_addr, sum(score * share) AS inflow
          FROM scores
          JOIN (FROM edges UNION ALL SELECT address, address, 0 FROM nodes) ON from_addr = address
          WHERE iteration < 20
          GROUP BY ALL)
    JOIN nodes ON address = to_addr
)
SELECT address, score, (SELECT count(*) FROM edges WHERE to_addr = address) AS payers
FROM scores
WHERE iteration = 20
