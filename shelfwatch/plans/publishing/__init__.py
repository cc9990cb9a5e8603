"""Publish one day's output of all three jobs to tables that external tools can read directly."""
