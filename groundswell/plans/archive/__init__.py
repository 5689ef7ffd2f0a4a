"""Jobs that transform, maintain and profile the RSVP archive."""
