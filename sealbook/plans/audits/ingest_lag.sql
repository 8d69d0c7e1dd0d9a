-- uses: configured_logs
WITH lags AS (
    SELECT event_name, make_timestamp(epoch_us(seen_at))::DATE AS day,
           list_sort(list((epoch_us(seen_at) // 1000 - timestamp)::DECIMAL(38, 0))) AS lag
    FROM configured_logs JOIN (SELECT DISTINCT * FROM raw_txs) USING (chain, block_number, hash)
    WHERE timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT event_name, day, len(lag) AS logs, lag[(50 * logs + 99) // 100] AS p50_ms,
       lag[(99 * logs + 99) // 100] AS p99_ms, lag[logs] AS max_ms,
       len([ms FOR ms IN lag IF ms > 30000]) AS over_cycle
FROM lags
