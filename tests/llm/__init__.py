"""Tests for the corpus operators. All inline text in these tests is synthetic."""
