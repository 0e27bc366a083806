"""Machine learning models for cases that the manually maintained rules do not cover."""
