-- uses: preconf_txs
SELECT committer,
       CASE WHEN s IS NULL OR e IS NULL OR d IS NULL THEN 'unknown'
            WHEN e <= s THEN 'bad_window'
            WHEN d < s THEN 'early'
            WHEN d >= e THEN 'expired'
            ELSE 'tenth_' || 10 * (d - s) // (e - s) END AS phase,
       count(*) AS preconfs, count(*) FILTER (isslash) AS slashed,
       avg(decay_multiplier) AS mean_multiplier, coalesce(sum(bid_eth), 0) AS bid_eth,
       coalesce(sum(decayed_bid_eth), 0) AS decayed_bid_eth
FROM (SELECT *, decaystarttimestamp::HUGEINT AS s, decayendtimestamp::HUGEINT AS e,
             dispatchtimestamp::HUGEINT AS d
      FROM preconf_txs)
GROUP BY ALL
