"""Iterative algorithms over edge tables ``(src, dst, ...)``."""
