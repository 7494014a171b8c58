"""Readers and writers: Parquet tables, CSV exports, Avro files and catalog tables."""
