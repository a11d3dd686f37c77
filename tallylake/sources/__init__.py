"""Readers and writers: databases, landed CSV, Parquet folders and the catalog."""
