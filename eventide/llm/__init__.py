"""Preparing training text: cleaning, scoring, deduplicating, mixing, writing.

Each module holds one operator with its own general interface and, below it,
the named job that applies the operator to a folder of tables.  Nothing else
in the library imports this subpackage.
"""
