-- uses: merge_staked_senders
-- The stakes of both registries that name a staker.
FROM (SELECT valblspubkey, block_number, 1 AS registry, txoriginator AS staker FROM staked_old
      UNION ALL
      SELECT valblspubkey, block_number, 2, msgsender FROM merge_staked_senders)
WHERE staker IS NOT NULL
