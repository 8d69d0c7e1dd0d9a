SELECT s.block_number, s.valblspubkey,
       coalesce(arg_max(o.txoriginator, o.block_number), s.msgsender) AS msgsender,
       s.amount, s.hash, count(o.txoriginator) > 0 AS corrected
FROM staked s
LEFT JOIN staked_old o ON o.valblspubkey = s.valblspubkey AND o.txoriginator <> s.msgsender
GROUP BY s.block_number, s.valblspubkey, s.msgsender, s.amount, s.hash
