"""Readers and writers for the fact store, raw JSON, long-format CSV files and databases."""
