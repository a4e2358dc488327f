"""Data sources and sinks: Parquet folders, workbooks and SQL databases."""
