"""Extract values from free text. Inputs are not trimmed, normalized or truncated before parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    instr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_substr,
    substr,
    substring,
    substring_index,
    when,
)


def text_between(text: Column, start_delim: str, end_delim: str) -> Column:
    """Extract the text between the first ``start_delim`` and the next ``end_delim``, or null if either is missing."""
    start = instr(text, start_delim)
    remainder = substr(text, start + len(start_delim))
    return when(
        (start > 0) & remainder.contains(end_delim),
        substring_index(remainder, end_delim, 1),
    )


def dotted_word(text: Column) -> Column:
    """Extract the first run of ASCII letters between a space and a period, or null if there is no match."""
    return nullif(regexp_extract(text, r" ([A-Za-z]+)\.", 1), lit(""))


def leading_field(text: Column, separator: str = ",") -> Column:
    """Lowercase and return the text before the first ``separator``, or the whole text if it has no separator."""
    return lower(substring_index(text, separator, 1))


def token_prefix(text: Column, when_numeric: str) -> Column:
    """Return the first whitespace-delimited token, ``when_numeric`` if it is all digits, or null if there is none."""
    token = regexp_substr(text, lit(r"\S+"))
    return when(token.rlike(r"\A[0-9]+\z"), when_numeric).otherwise(token)


def number_or_default(text: Column, default: float = 0.0) -> Column:
    """Parse the text as a plain decimal number, ignoring surrounding whitespace. Return ``default`` if invalid."""
    number = regexp_extract(text, r"\A\s*+([+-]?[0-9]++(?:\.[0-9]++)?)\s*+\z", 1)
    return coalesce(number.try_cast("double"), lit(default))


def first_character(text: Column, default: str) -> Column:
    """Return the first code point, or ``default`` if the text is null or empty."""
    return when(text != "", substring(text, 1, 1)).otherwise(default)


def number_parity(text: Column) -> Column:
    """Return 2 if the first run of digits is even, 1 if it is odd, or 0 if there are no digits.

    Only the run's last digit is cast, so long numbers cannot overflow.
    """
    last_digit = regexp_extract(text, r"[0-9](?![0-9])", 0).try_cast("int")
    return coalesce(2 - last_digit % 2, lit(0))
