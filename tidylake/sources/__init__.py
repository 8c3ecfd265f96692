"""Readers for the lake's raw inputs: Parquet tables, CSV files, NDJSON trees
and recorded pages of the paged works source."""
