"""Readers and writers: Parquet tables, CSV with the study's conventions, versioned tables."""

from tabpredict.sources.tables import read_table, table_path
