-- Each distinct log that has a config.
SELECT l.*, c.event_name, lower(trim(c.event_name, ' ')) AS table_name, c.start_block
FROM (SELECT DISTINCT * FROM raw_logs) l
JOIN event_configs c USING (chain, topic0)
