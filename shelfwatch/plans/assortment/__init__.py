"""Assortment pipeline: marketplace listings by leaf category and brand."""
