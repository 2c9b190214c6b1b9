"""Reusable DataFrame transformations that are not built into Spark."""
