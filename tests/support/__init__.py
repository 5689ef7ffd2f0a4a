"""Test helpers: reference implementations, synthetic tables and comparison utilities."""
