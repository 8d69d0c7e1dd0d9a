SELECT chain, topic0, count(*) AS logs, count(DISTINCT address) AS contracts,
       count(DISTINCT hash) AS transactions,
       min(block_number) AS first_block, max(block_number) AS last_block,
       first(address ORDER BY address_logs DESC, address) AS top_address,
       coalesce(topic0 IN (SELECT topic0 FROM event_configs), false) AS configured_elsewhere
FROM (SELECT *, count(*) OVER (PARTITION BY chain, topic0, address) AS address_logs
      FROM (SELECT DISTINCT * FROM raw_logs) ANTI JOIN event_configs USING (chain, topic0))
GROUP BY chain, topic0
