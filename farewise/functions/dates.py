"""Date and time-of-day parsing for landed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farewise.functions.evaluation import once

#: Calendar date year-month-day with a 1- or 2-digit month and day.
DATE_TEXT = r"^\d{4}-\d{1,2}-\d{1,2}$"

#: Time of day HH:MM with optional seconds.
TIME_TEXT = r"^(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?$"

#: Texts that stand for "no date" in landed records.
NO_DATE_TEXTS = ("", "None", "nan")


def is_missing_date_text(text: Column) -> Column:
    return text.isNull() | text.isin(*NO_DATE_TEXTS)


def date_from_prefix(text: Column) -> Column:
    """The calendar date (``DATE_TEXT``) in the first ten characters, else null.

    Digits and exactly two dashes, the first after a 4-digit year, then Spark's
    own date cast (which refuses impossible dates): the same rule as the
    pattern without a regular expression per row.
    """
    def parsed(head: Column) -> Column:
        shape = (F.translate(head, "0123456789", "") == "--") & (F.instr(head, "-") == 5)
        return F.when(shape, head.try_cast("date"))

    return once(F.substring(text, 1, 10), parsed)


def is_time_text(text: Column) -> Column:
    return F.coalesce(text.rlike(TIME_TEXT), F.lit(False))


def is_blank_or_null(text: Column) -> Column:
    return text.isNull() | (text == "")


def bad_time_text(text: Column) -> Column:
    """Present (non-null, non-empty) and not a time of day."""
    return ~is_blank_or_null(text) & ~is_time_text(text)


def iso_date_text(value: Column) -> Column:
    """Date (or timestamp) as 'YYYY-MM-DD' text; null stays null."""
    return F.date_format(value, "yyyy-MM-dd")
