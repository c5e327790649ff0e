"""Readers and writers: stored Parquet tables, headed CSV, XLSX workbooks and landing folders."""
