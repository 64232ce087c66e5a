"""Reusable DataFrame transformations for building custom jobs."""
