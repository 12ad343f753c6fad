"""Readers and writers for Parquet, CSV, raw text files and versioned output directories."""
