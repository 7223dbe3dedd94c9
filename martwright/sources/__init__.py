"""Readers for clinic data: Parquet source tables, delimited extracts and the billing warehouse."""
