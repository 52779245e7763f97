"""Scans and sinks: lake Parquet, delimited text, workbooks, ZIP archives and JDBC."""
