"""Ingestion queries for landed CSV files."""
