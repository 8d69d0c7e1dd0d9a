-- uses: stake_records
WITH RECURSIVE links AS (
    SELECT DISTINCT a.staker AS address, b.staker AS neighbour
    FROM stake_records a JOIN stake_records b USING (valblspubkey)
), reached AS (
    SELECT address, address AS origin FROM links GROUP BY address HAVING min(neighbour) = address
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (address) WHERE neighbour > origin
), members AS (
    SELECT address, min(origin) AS cluster_id FROM reached GROUP BY address
)
SELECT address, cluster_id, cluster_addresses, cluster_validators
FROM members
JOIN (SELECT cluster_id, count(DISTINCT address) AS cluster_addresses,
             count(DISTINCT valblspubkey) AS cluster_validators
      FROM members JOIN stake_records ON staker = address
      GROUP BY cluster_id) USING (cluster_id)
