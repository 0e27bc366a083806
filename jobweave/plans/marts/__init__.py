"""Market analytics on canonical postings and positions."""
