"""Standardize raw records into canonical postings."""
