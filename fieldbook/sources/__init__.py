"""Data sources and sinks: Parquet tables, delivered files and SQL databases."""
