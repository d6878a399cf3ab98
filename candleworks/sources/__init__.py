"""Data sources and sinks: explicit schemas, stored tables, JSON Lines, SQL databases and stored queries."""
