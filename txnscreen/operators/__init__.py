"""Reusable DataFrame transformations used to build the jobs."""
