"""Text matching and display helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_pattern(needle: str) -> str:
    """LIKE pattern for "contains needle".

    ``%`` and ``_`` typed by the user stay wildcards, as the offers endpoint
    has always treated them; a backslash is matched literally.
    """
    return "%" + needle.replace("\\", "\\\\") + "%"


def ilike_contains(column: Column, needle: str) -> Column:
    """Case-insensitive contains (Unicode lower-casing, no accent folding).

    A null column never matches.
    """
    return F.coalesce(column.ilike(contains_pattern(needle)), F.lit(False))


def any_ilike_contains(columns: list[Column], needle: str) -> Column:
    return reduce(lambda a, b: a | b, [ilike_contains(c, needle) for c in columns])


def non_empty(column: Column) -> Column:
    """Neither null nor the empty string."""
    return column.isNotNull() & (column != "")


def stop_label(stops: Column) -> Column:
    """0 -> 'Direct', 1 -> '1 stop', n -> 'n stops'."""
    return (F.when(stops == 0, F.lit("Direct"))
            .when(stops == 1, F.lit("1 stop"))
            .otherwise(F.concat(stops.cast("string"), F.lit(" stops"))))
