"""Jobs that compute, rank and tune the trend scores."""
