"""Data sources: stored tables, file streams, Kafka brokers and replays."""
