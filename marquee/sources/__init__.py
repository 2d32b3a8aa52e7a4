"""Readers and writers: Parquet tables, CSV, keyed JSON, binary assets, stored HTML."""
