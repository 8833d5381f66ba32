"""Readers and writers: stored tables, topics, JSON-lines files and versioned results."""
