"""Reusable DataFrame transformations that the jobs and reports compose."""
