"""Calendar tables and queries that map orders to calendar periods."""
