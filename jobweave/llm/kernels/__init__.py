"""NumPy routines that run inside tasks, each on a portion of rows or a group of bounded size."""
