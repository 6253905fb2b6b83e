"""Builders of test rows, and plain-Python versions of the jobs to compare them with."""
