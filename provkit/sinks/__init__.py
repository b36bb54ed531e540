"""Sinks: writers that refuse to overwrite and return what they stored."""

__all__ = [
]
