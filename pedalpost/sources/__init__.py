"""Readers that turn text files and stored tables into typed DataFrames."""
