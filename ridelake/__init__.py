"""Bike-share trip data on Spark: generation, ingestion, masking, enrichment, maintenance and analytics."""

__version__ = "0.1.0"
