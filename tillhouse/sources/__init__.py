"""Table I/O: declared schemas, CSV and Parquet sources, and a table store with atomic commits."""
