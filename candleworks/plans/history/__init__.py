"""Short-term bar history: merging staged bars, backfilling, and SQL database import and export."""
