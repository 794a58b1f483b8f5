"""Input table readers and keyed writes to partitioned Parquet tables."""
