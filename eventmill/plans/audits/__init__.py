"""Reports on event data quality issues and their impact on the features."""
