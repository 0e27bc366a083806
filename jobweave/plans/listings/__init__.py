"""Manually collected sheets that compare how platforms present the same advert."""
