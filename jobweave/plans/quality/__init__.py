"""Audits, data quality tests and evaluation against manually labeled data."""
