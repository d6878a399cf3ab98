"""Asset master: daily refresh, change history and collection targets."""
