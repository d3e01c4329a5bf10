"""Data sources and sinks: incoming CSV files, Parquet tables and the warehouse directory."""
