"""Competitor price analytics for marketplace data, on Apache Spark."""

from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.session import build_session

__all__ = ["DEFAULT_RULES", "Rules", "build_session"]
