-- uses: stored_keys
SELECT table_name, coalesce(max(block_number), 0) AS mark
FROM unnest(['unopenedcommitmentstored', 'openedcommitmentstored', 'openedcommitmentstoredv2',
             'commitmentprocessed', 'l1transactions', 'staked', 'staked_old']) names(table_name)
LEFT JOIN stored_keys USING (table_name)
GROUP BY table_name
