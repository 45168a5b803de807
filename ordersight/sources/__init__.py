"""Readers and writers for raw exports, curated tables and CSV files."""
