"""Accounts, assets, sectors, indexes and themes, stored as JSON documents in a change log."""
