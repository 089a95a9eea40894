"""Readers for Parquet tables and for directories of CSV files with schema drift."""
