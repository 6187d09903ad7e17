"""Product analytics reports over the event history."""
