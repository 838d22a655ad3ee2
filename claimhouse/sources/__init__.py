"""Readers for Parquet tables, inbound JSON and published CSV."""
