"""Integer parsing of raw text fields and range checks for the typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.specs import INT_MAX, INT_MIN

INTEGER_TEXT = r"\A\s*[+-]?[0-9]+\s*\z"


def is_integer_text(text: Column) -> Column:
    return F.coalesce(text.rlike(INTEGER_TEXT), F.lit(False))


def integer_text_value(text: Column) -> Column:
    """DECIMAL(38,0) value of optionally signed decimal digits with surrounding
    white space; null for anything else, and beyond 38 digits after leading zeros."""
    digits = F.regexp_replace(text, r"\A\s*([+-]?)0*([0-9]+)\s*\z", "$1$2")
    return F.when(text.rlike(INTEGER_TEXT), digits.try_cast("decimal(38,0)"))


def in_int_range(value: Column) -> Column:
    return value.between(F.lit(INT_MIN), F.lit(INT_MAX))
