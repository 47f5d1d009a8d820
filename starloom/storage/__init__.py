"""Table storage: plain Parquet directories, published snapshots and scratch directories."""
