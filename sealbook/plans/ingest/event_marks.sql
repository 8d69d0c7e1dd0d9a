-- uses: stored_keys
-- Each config with its table's mark, and the block past which its logs are new.
SELECT lower(trim(event_name, ' ')) AS table_name, chain, coalesce(mark, 0) AS old_mark,
       greatest(old_mark, start_block) AS above
FROM event_configs
LEFT JOIN (SELECT table_name AS name, max(block_number) AS mark
           FROM stored_keys WHERE table_name <> 'l1transactions' GROUP BY ALL)
       ON name = lower(trim(event_name, ' '))
