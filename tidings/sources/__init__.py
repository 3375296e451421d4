"""Data sources: stored tables, live streams, and captures replayed as streams."""
