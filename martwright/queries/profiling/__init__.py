"""Exact and approximate profiles of the raw tables."""
