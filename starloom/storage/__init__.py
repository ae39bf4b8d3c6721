"""The storage layer: published Parquet tables and scratch space for intermediate results."""
