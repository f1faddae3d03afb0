"""Reusable relational building blocks for the survey jobs."""
