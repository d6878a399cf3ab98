"""Analytics on the data lake: returns, price bands, top movers and asset correlations."""
