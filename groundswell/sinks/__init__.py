"""Directory and table sinks that stay consistent when a write is retried or interrupted."""
