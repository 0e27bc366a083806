"""Canonical table loads and the end-to-end pipeline from the raw zone to the marts."""
