"""Models trained on the store to rank new tweets and to recommend content and search queries."""
