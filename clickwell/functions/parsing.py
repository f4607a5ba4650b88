"""Strict parsing of delimited text fields."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# An optional sign followed by ASCII digits, nothing else (no spaces).
INT_PATTERN = r"^[+-]?[0-9]+\z"


def strip_one_cr(line: Column) -> Column:
    """Remove a single trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def strict_int(field: Column) -> Column:
    """The field as a 32-bit int when it is a signed run of ASCII digits that fits; else null."""
    return F.when(field.rlike(INT_PATTERN), field.try_cast("int"))


def empty_to_null(field: Column) -> Column:
    """An empty text field is missing."""
    return F.when(field != "", field)
