"""Intermediate tables of the operators in this package."""

from provkit.sinks.scratch import discard, stored

__all__ = ["discard", "stored"]
