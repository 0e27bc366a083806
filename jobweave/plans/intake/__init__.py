"""Ingestion jobs for the raw zone and platform feeds, upstream of standardization."""
