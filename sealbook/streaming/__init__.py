"""Structured Streaming jobs that update their tables incrementally and resume from checkpoints.

Late data is never dropped, so there are no watermarks. State that grows with data volume is
kept in the store's tables rather than in Spark's state store. Spark replays an interrupted
micro-batch, so every batch handler is idempotent.

Each `start_*` function takes streaming DataFrames from any source and returns the running query.
Each `stream_*` job reads a data directory until all available input is processed or, with
`continuous`, until it is stopped. `files_per_cycle` splits a large backlog into micro-batches.
"""
