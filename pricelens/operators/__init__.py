"""DataFrame operators: parsing, series windows, summaries, merges, alerts and title clustering."""
