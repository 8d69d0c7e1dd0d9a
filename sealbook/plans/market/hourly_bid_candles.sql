-- uses: preconf_txs
WITH candles AS (
    SELECT committer, date_trunc('hour', date) AS hour, count(*) AS preconfs,
           first(bid ORDER BY date, commitmentindex, hash) AS open_bid, max(bid) AS high_bid,
           min(bid) AS low_bid, last(bid ORDER BY date, commitmentindex, hash) AS close_bid
    FROM preconf_txs
    WHERE committer IS NOT NULL AND date IS NOT NULL AND bid IS NOT NULL
    GROUP BY ALL
), hours AS (
    SELECT committer, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour_start
    FROM candles
    GROUP BY committer
)
SELECT h.committer, hour_start, if(hour = hour_start, preconfs, 0) AS preconfs,
       if(hour = hour_start, open_bid, c.close_bid) AS open_bid,
       if(hour = hour_start, high_bid, c.close_bid) AS high_bid,
       if(hour = hour_start, low_bid, c.close_bid) AS low_bid, c.close_bid
FROM hours h ASOF JOIN candles c ON h.committer = c.committer AND hour_start >= hour
