"""Readers and writers: Parquet tables, CSV files and exports, saved models."""
