SELECT count(*) AS mismatched_pairs,
       count(DISTINCT (s.block_number, s.valblspubkey)) AS rows_to_update,
       count(DISTINCT s.valblspubkey) AS validators
FROM staked s
JOIN staked_old o ON o.valblspubkey = s.valblspubkey AND o.txoriginator <> s.msgsender
