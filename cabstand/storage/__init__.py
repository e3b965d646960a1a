"""Storage backends: the Parquet lake, a JDBC database and shared scratch space."""
