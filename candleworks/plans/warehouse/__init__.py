"""Warehouse jobs: history-to-lake migration, retention, and the fact tables, marts and exports built on the lake."""
