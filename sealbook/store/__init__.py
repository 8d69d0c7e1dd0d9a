"""Storage for job output: Parquet tables that stay consistent if a writer is interrupted."""

from sealbook.store.root import Store

__all__ = ["Store"]
