"""Operators that prepare web-scale text for training language models.

Each module holds one operator with its general interface and the query that applies it
to a folder of source tables.
"""
