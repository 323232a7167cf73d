"""Readers and writers for tables, CSV files, topics and the reporting database."""
