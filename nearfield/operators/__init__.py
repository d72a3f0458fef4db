"""Operators: the nearest-site search and the jobs built on its matches."""
