"""The five-minute collector: builds bars from landed broker responses, with gate checks and run reports."""
