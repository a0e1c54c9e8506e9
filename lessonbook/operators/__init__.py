"""Operators: pure DataFrame-to-DataFrame functions over the studio tables."""
