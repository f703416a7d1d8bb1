"""Multi-valued text fields: items joined by comma-space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact separator of list fields such as categories and friends.
LIST_SEPARATOR = ", "


def split_list(col: Column | str) -> Column:
    """Split on the exact two characters comma-space, with no trimming.

    ``'a,b'`` stays one item, ``''`` gives ``['']`` and null stays null.
    """
    return F.split(F.col(col) if isinstance(col, str) else col, LIST_SEPARATOR, -1)


def list_has(col: Column | str, value: str) -> Column:
    """Whole-item, case-sensitive membership; null for a null list."""
    return F.array_contains(split_list(col), F.lit(value))
