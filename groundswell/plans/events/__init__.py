"""Jobs that analyze demand for individual events."""
