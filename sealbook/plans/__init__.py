"""Batch jobs. Each job takes a SparkSession and a data directory, and returns its result.

Jobs that write also take a `store_dir`. If it is omitted, they do a dry run against a new store
in the shared directory, leaving existing data unchanged.
"""
