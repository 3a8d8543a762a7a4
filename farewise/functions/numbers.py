"""Numeric parsing and rounding as native column expressions.

Landed values are text. A number is accepted when its text is a decimal
literal: optional sign, digits with single underscores between digits, an
optional fraction and an optional exponent. ``NaN``, ``inf`` and suffixed
forms such as ``12.5d`` are refused (Spark's own cast would accept the last).
All rounding is half-up on exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Base-currency units per local-currency unit: 620 local = 1 base.
LOCAL_PER_BASE = 620

#: Highest accepted offer price in the base currency.
MAX_PRICE = 50000

_DIGITS = r"\d(?:_?\d)*"
#: A decimal literal, blanks allowed around it.
NUMBER_TEXT = (rf"^\s*[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})"
               rf"(?:[eE][+-]?{_DIGITS})?\s*$")


def is_number_text(text: Column) -> Column:
    """True when ``text`` is a decimal literal (null stays null)."""
    return text.rlike(NUMBER_TEXT)


def _without_underscores(text: Column) -> Column:
    # Spark's numeric casts trim surrounding blanks themselves.
    return F.when(text.contains("_"), F.replace(text, F.lit("_"), F.lit(""))).otherwise(text)


def number_text_to_double(text: Column) -> Column:
    """Double value of a decimal literal, null for anything else."""
    return F.when(is_number_text(text), _without_underscores(text).try_cast("double"))


def number_text_to_decimal(text: Column) -> Column:
    """Exact decimal value of a decimal literal (18 fraction digits)."""
    return F.when(is_number_text(text), _without_underscores(text).try_cast("decimal(38,18)"))


def count_from_text(text: Column) -> Column:
    """Non-negative integer truncated toward zero; 0 when missing or invalid."""
    value = number_text_to_double(text).try_cast("int")
    return F.coalesce(F.greatest(value, F.lit(0)), F.lit(0))


def count_from_number(value: Column) -> Column:
    """Same rule for an already numeric (double) value."""
    return F.coalesce(F.greatest(value.try_cast("int"), F.lit(0)), F.lit(0))


def base_from_local(local: Column) -> Column:
    """Base-currency price from a local amount, half-up to cents."""
    exact = local.try_cast("decimal(38,6)") / F.lit(LOCAL_PER_BASE)
    return F.round(exact, 2).try_cast("decimal(10,2)")


def local_from_price(price: Column) -> Column:
    """Local equivalent of a base price, half-up to an integer (bigint)."""
    return F.round(price * F.lit(LOCAL_PER_BASE), 0).try_cast("bigint")


def half_up_mean(value: Column, scale: int = 2, type_name: str = "decimal(14,2)") -> Column:
    """Exact mean of a decimal column, rounded half-up; nulls ignored.

    ``avg`` on decimals divides to six places first, which can round twice.
    Dividing the exact sum by the count keeps twenty places, so a single
    half-up rounding to ``scale`` places is exact for any realistic count.
    """
    mean = F.try_divide(F.sum(value), F.count(value))
    return F.round(mean, scale).try_cast(type_name)
