"""Reusable DataFrame transformations that can be chained with ``df.transform``."""
