"""Readers and writers for Parquet inputs, versioned output tables, CSV files and relational databases."""
