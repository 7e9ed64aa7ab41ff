"""Tests for the corpus operators. All text data is synthetic."""
