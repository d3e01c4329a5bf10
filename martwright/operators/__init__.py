"""Generic DataFrame transformations that are independent of the marketplace tables."""
