-- uses: decoded_logs
SELECT table_name, block_number, row_key, count(*) AS events, min(log_index) AS kept_log_index,
       count(DISTINCT (topic1, topic2, topic3, data)) AS distinct_payloads
FROM decoded_logs
WHERE fault IS NULL AND row_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
