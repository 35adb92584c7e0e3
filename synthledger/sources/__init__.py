"""Data sources and sinks: Parquet tables, streaming feeds and relational databases."""
