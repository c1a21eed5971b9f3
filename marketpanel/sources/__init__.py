"""Schema definitions, landing file readers and the store's Parquet tables."""
