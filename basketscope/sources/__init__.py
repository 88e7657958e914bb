"""Readers and writers: Parquet tables, supplier CSV files, work folders."""
