-- uses: preconf_txs
SELECT * FROM preconf_txs
