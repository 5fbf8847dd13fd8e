"""Readers and writers: Parquet tables, JSON request bodies, CSV history, Avro snapshots, JDBC."""
