"""Jobs that analyse answers by location."""
