"""Readers and writers for data directories, explorer API pages, CSV files, tables and databases."""
