"""Readers and writers for the export endpoint, the landing area, CSV exports and stored tables."""
