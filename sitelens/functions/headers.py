"""Parsing and type conversion for client-supplied headers."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, translate, when

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def strip(value: Column) -> Column:
    """Trim Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(value, lit(WHITESPACE))


def header_text(header: Column) -> Column:
    """Return the trimmed header, or an empty string if it is missing."""
    return coalesce(strip(header), lit(""))


def try_parse_integer(header: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint, returning null if invalid or out of range."""
    # Try the raw value first: trimming is expensive, and nearly all numbers are unpadded.
    candidates = (
        when(value.rlike(_INTEGER_PATTERN), value) for value in (header, strip(header))
    )
    return coalesce(*candidates).try_cast("bigint")


def header_integer(header: Column) -> Column:
    """Parse the header as an integer, defaulting to 0 if it is missing or invalid."""
    return coalesce(try_parse_integer(header), lit(0))


def ascii_lower(value: Column) -> Column:
    """Lowercase ASCII letters only; ``lower`` would also convert the Kelvin sign to k."""
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)
