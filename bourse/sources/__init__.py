"""Readers and writers: raw CSV and parquet tables in, CSV reports and catalog tables out."""
