"""Models trained on the event history and the feature table."""
