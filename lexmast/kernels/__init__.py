"""Small NumPy helpers that work on one bounded batch of rows at a time."""
