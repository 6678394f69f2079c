"""Readers for tables, CSV files and raw CSV export lines."""
