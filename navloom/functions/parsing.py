"""Strict parsers for raw string columns. Unparseable values become null.

Spark's casts alone are too lenient: they accept ``1d`` as a number and ``2024-1`` as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, lit, rint, when

from navloom.functions.numbers import finite_or_null

# Strings that represent a missing value in source files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
INFINITY_PATTERN = r"(?i)\A *[+-]?inf(inity)? *\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_AND_TIME_PATTERN = DATE_PATTERN.replace(
    r"\z", r"( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?\z"
)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~array_contains(lit(list(MISSING_TOKENS)), text), text)


def is_malformed_number(text: Column) -> Column:
    """Return whether the text is neither missing nor numeric."""
    is_numeric = text.rlike(NUMBER_PATTERN) | text.rlike(INFINITY_PATTERN)
    return null_if_missing(text).isNotNull() & ~is_numeric


def parse_number(text: Column) -> Column:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces."""
    return when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse an integer, also accepting whole-valued decimals such as ``4.0``."""
    number = parse_number(text)
    return when(number == rint(number), number.try_cast("int"))


def parse_date(text: Column, allow_time: bool = False) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. ``allow_time`` ignores a trailing `` HH:mm:ss``."""
    pattern = DATE_AND_TIME_PATTERN if allow_time else DATE_PATTERN
    return when(text.rlike(pattern), text.try_cast("date"))


def parse_as(text: Column, data_type: str, allow_time: bool = False) -> Column:
    """Parse the text as a ``string``, ``double``, ``int`` or ``date``."""
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_date(text, allow_time)
    return {"double": parse_number, "int": parse_integer}[data_type](text)


def is_unparseable(text: Column, data_type: str) -> Column:
    """Return whether non-missing text fails to parse as the type. Dates may include a time."""
    if data_type == "string":
        return lit(False)
    return (
        parse_as(text, data_type, allow_time=True).isNull()
        & null_if_missing(text).isNotNull()
    )
