"""I/O for CSV extracts, published Parquet tables, backups and scratch space."""
