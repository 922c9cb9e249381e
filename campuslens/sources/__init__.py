"""Readers and writers: Parquet tables, delimited files, saved HTML pages, sinks."""
