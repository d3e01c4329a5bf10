"""Queries that build and validate the warehouse models."""
