-- uses: preconf_txs
SELECT date::DATE AS day,
       coalesce(nullif(translate(trim(graffiti, ' ' || chr(0)),
                                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
                '(unknown)') AS builder,
       count(*) AS preconfs, count(DISTINCT hash) AS transactions,
       count(*) FILTER (isslash) AS slashed, coalesce(sum(bid_eth), 0) AS bid_eth,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM (SELECT *, CASE WHEN regexp_full_match(builder_graffiti, '0x([0-9a-fA-F]{2})*')
                     THEN try(decode(unhex(builder_graffiti[3:]))) END AS graffiti
      FROM preconf_txs)
WHERE date IS NOT NULL
GROUP BY day, builder
