"""Jobs that write to, consume and monitor the message log."""
