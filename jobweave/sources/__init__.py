"""Readers and writers for input tables, rule tables, CSV files, platform directories and output tables."""
