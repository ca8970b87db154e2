"""Readers and writers: feed files, Parquet tables, relational databases and document collections."""
