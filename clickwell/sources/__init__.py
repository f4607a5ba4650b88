"""Readers and writers: raw tab-separated click logs, Parquet tables, CSV and JSON reports."""
