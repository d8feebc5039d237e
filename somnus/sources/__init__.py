"""Readers for landing data: Parquet tables, CSV files, JSON-array files and workbooks."""
