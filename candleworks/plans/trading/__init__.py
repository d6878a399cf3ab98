"""Trading plans: price band signals, fills, positions and profit and loss (P&L)."""
