"""Output sinks: Parquet tables, CSV exports and serving tables."""
