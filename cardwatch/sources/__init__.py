"""Readers: Parquet tables, dated feed files (CSV and XLSX) and JDBC source tables."""
