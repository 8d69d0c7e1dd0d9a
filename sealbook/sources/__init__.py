"""Sources and sinks outside the store: landed Parquet tables and databases."""
