"""Build the `preconf_txs` table from commitment lifecycle events, and query it."""
