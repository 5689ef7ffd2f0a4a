"""Topic analysis jobs: trends over time and relationships between topics."""
