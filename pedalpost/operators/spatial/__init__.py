"""Exact spatial searches over 2D points ``(id, x, y)`` that avoid all-pairs comparisons."""
