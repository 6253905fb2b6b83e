"""Tests for the corpus operators and the corpus pipeline."""
