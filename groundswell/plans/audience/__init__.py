"""Jobs that analyze members and the groups they RSVP to."""
