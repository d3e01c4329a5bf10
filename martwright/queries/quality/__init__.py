"""Data quality rules for the raw tables and the order feed."""
