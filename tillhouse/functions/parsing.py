"""Lenient parsing of raw strings. Malformed values become null, with or without ANSI mode.

Spark's casts do the conversion. The regex patterns reject input that the casts would wrongly accept, such as
non-ASCII digits, control characters and five-digit years.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MONEY

_MANTISSA_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_DECIMAL_PATTERN = rf"\A\s*+{_MANTISSA_PATTERN}\s*+\z"
_SCIENTIFIC_PATTERN = rf"\A\s*+{_MANTISSA_PATTERN}[eE][+-]?\d++\s*+\z"
_DATE_PATTERN = r"(?s)\A\s*+(?!0000)\d{4}(?:-\d{1,2}(?:-\d{1,2}(?:[ T].*+)?)?)?\s*+\z"


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII strings use `lower`, which is equivalent and much faster than `translate`."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def parse_day(text: Column) -> Column:
    """Parse YYYY, YYYY-MM or YYYY-MM-DD, with or without padding, ignoring any time component after the day."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_money(text: Column) -> Column:
    """Parse a decimal number, rounding half away from zero to four decimal places."""
    return _sanitize_numeric_string(text).try_cast(MONEY)


def parse_quantity(text: Column) -> Column:
    """Parse a decimal number and truncate it toward zero."""
    # Drop the fractional part first so the cast cannot round up a long run of nines.
    truncated = F.regexp_replace(_sanitize_numeric_string(text), r"\.\d++\s*+\z", ".0")
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int")).otherwise(
        truncated.try_cast("decimal(38,27)").try_cast("int")
    )


def parse_as(text: Column, sql_type: str, strict_integers: bool = False) -> Column:
    """Parse a CSV field as its declared SQL type."""
    if sql_type == "string":
        return text
    if sql_type == MONEY:
        return parse_money(text)
    if sql_type in ("int", "bigint"):
        if strict_integers:
            return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))
        # Exporters that store nullable integers as floats write 17 as 17.0.
        return F.coalesce(
            text.try_cast(sql_type),
            F.regexp_replace(text, r"\.0*\s*\z", "").try_cast(sql_type),
        )
    return text.try_cast(sql_type)


def _sanitize_numeric_string(text: Column) -> Column:
    """Return a numeric string that is safe to cast to decimal, or null if `text` cannot be converted.

    An extreme exponent makes even `try_cast` hang or raise, so the magnitude is checked as a double first.
    """
    magnitude = F.abs(text.try_cast("double"))
    return F.when(text.rlike(_DECIMAL_PATTERN), text).when(
        text.rlike(_SCIENTIFIC_PATTERN),
        F.when(magnitude < 1e-9, "0").when(magnitude < 1e20, text),
    )
