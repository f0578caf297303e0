"""Readers of keyed logs stored as Parquet, and of message topics."""
