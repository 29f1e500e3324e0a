"""Readers for source data: tables, CSV files, ZIP archives and series feeds."""
