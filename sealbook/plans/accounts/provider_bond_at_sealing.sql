-- uses: decoded_logs
SELECT chain, block_number, log_index, param['commitmentindex'] AS commitmentindex, committer,
       coalesce(sum(change_wei) OVER earlier, 0) AS bond_wei,
       max(block_number) FILTER (change_wei IS NOT NULL) OVER earlier AS last_change_block
FROM (SELECT *, coalesce(param['committer'], param['provider']) AS committer,
             if(event_name = 'ProviderBonded', 1, -1) * param['amount']::DECIMAL(38, 0) AS change_wei
      FROM decoded_logs
      WHERE fault IS NULL
        AND event_name IN ('UnopenedCommitmentStored', 'ProviderBonded', 'ProviderPenalized'))
WINDOW earlier AS (PARTITION BY chain, committer ORDER BY block_number, log_index)
QUALIFY event_name = 'UnopenedCommitmentStored'
