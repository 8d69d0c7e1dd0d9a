-- uses: preconf_txs
WITH weeks AS (
    SELECT DISTINCT bidder, date_trunc('week', date)::DATE AS week
    FROM preconf_txs
    WHERE bidder IS NOT NULL AND date IS NOT NULL
), cohorts AS (
    SELECT bidder, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks
    GROUP BY bidder
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS active_bidders,
       cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (bidder)
GROUP BY cohort_week, weeks_since, cohort_size
