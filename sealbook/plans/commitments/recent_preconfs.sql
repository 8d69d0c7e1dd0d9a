-- uses: preconf_txs
SELECT (row_number() OVER (
            ORDER BY inc_block_number DESC NULLS FIRST, commitmentindex, hash,
                     committer NULLS FIRST, commitmentdigest NULLS FIRST, isslash NULLS FIRST,
                     timestamp NULLS FIRST, builder_graffiti NULLS FIRST))::INT AS row_no, *
FROM preconf_txs
QUALIFY row_no <= 10
