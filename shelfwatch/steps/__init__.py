"""Debugging queries that apply individual operators to full input tables.

When a listing is missing from a report, use these queries to trace it through each step of a job.
Each step corresponds to one operator.
"""
