"""Storage for job outputs: Parquet tables with atomic commits, and CSV exports."""
