"""Readers and writers for the shop's JSON files and Parquet tables."""
