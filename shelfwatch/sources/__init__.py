"""Readers for input tables and landed responses, and writers for output tables and the run log."""
