"""Generate synthetic adverts with a ground-truth answer key."""
