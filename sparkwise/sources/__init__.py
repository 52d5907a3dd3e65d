"""Readers and writers: named Parquet tables, delimited text, JSON, ARFF, genotype files, word vectors,
XML sense dictionaries and spreadsheet folders."""

from sparkwise.sources.tables import read_table, read_tables

__all__ = ["read_table", "read_tables"]
