"""Event ingestion: downloads, the landing area and the stored event tables."""
