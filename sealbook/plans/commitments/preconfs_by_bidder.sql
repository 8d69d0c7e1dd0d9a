-- uses: preconf_txs
SELECT (row_number() OVER (
            ORDER BY commitmentindex, hash,
                     committer NULLS FIRST, commitmentdigest NULLS FIRST, isslash NULLS FIRST,
                     timestamp NULLS FIRST, builder_graffiti NULLS FIRST))::INT AS row_no,
       count(*) OVER () AS total_rows, *
FROM preconf_txs
WHERE bidder = (SELECT bidder FROM preconf_txs WHERE bidder IS NOT NULL
                GROUP BY bidder ORDER BY count(*) DESC, bidder LIMIT 1)
QUALIFY row_no <= 1000
