"""Text expressions: tokenising lines the way the text feed's jobs expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_keep_inner(line: Column, sep: str = " ") -> Column:
    """Split ``line`` on the literal ``sep``; empty tokens are kept except those
    at the end of the line.  An empty line gives one empty token and a line of
    separators only gives none.  ``sep`` is a single literal character.
    """
    esc = "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep
    trimmed = F.regexp_replace(line, f"(?:{esc})+\\z", "")
    parts = F.split(trimmed, esc, -1)
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(parts))


def tokens(line: Column) -> Column:
    """Words of a text line: split on one space, trailing empties dropped."""
    return split_keep_inner(line, " ")


def code_points(s: Column) -> Column:
    """Length in Unicode code points."""
    return F.length(s)


def equals_ignore_case(a: Column, b: Column) -> Column:
    return F.lower(a) == F.lower(b)


def normalise(s: Column) -> Column:
    """Trim surrounding spaces and lower-case."""
    return F.lower(F.trim(s))
