"""Predictive and unsupervised models of rides and tags."""
