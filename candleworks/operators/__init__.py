"""Reusable DataFrame operators for the jobs. Each documents its behaviour under key skew."""
