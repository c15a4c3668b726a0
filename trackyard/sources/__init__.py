"""Data I/O: declared schemas, CSV, Parquet, versioned tables and folders of raw files."""
