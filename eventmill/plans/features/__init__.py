"""Feature tables per conversation and per user."""
