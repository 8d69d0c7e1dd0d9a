"""Load raw logs, fetched batches and L1 transactions into keyed tables."""
