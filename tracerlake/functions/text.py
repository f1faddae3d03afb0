"""Text normalisation for grouping free-text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of grouped values: space, tab, newline,
# carriage return, form feed and vertical tab.
_EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def trim_space(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def folded(c: Column) -> Column:
    """Trimmed and lower-cased; null or empty becomes null."""
    t = F.lower(trim_space(c))
    return F.when(t != "", t)


def upper_trimmed(c: Column) -> Column:
    """Trimmed and upper-cased; null or empty becomes null."""
    t = F.upper(trim_space(c))
    return F.when(t != "", t)
