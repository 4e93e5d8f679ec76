"""Data ingestion and export: trip files, rider files, feeds and station polls."""
