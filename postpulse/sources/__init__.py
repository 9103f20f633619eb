"""Data sources and sinks: landed feeds, message logs, Parquet tables and the store."""
