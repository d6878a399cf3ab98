"""Processing of the typed quote feed: bar aggregation on any grid, late-quote impact, and data sketches of the feed."""
