"""Readers for CSV extracts and Parquet snapshots, and the tables that jobs write to."""
