"""Column expressions for extracting lines, links and words from text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    greatest,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
)

# A link is a non-empty, double-quoted href value; the attribute name is case-insensitive.
LINK_PATTERN = r'(?i)href="([^"]+)"'
# A word is a run of Unicode letters, numbers and underscores. Java's \w covers ASCII only.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def lines(text: Column) -> Column:
    """Split on LF or CRLF. A lone CR is preserved, and a trailing newline adds no empty line."""
    normalized = replace(text, lit("\r\n"), lit("\n"))
    body = when(
        text.endswith("\n"), left(normalized, length(normalized) - 1)
    ).otherwise(normalized)
    return when(text != "", split(body, "\n"))


def links(text: Column) -> Column:
    """Extract all link targets in order, without normalizing them."""
    return regexp_extract_all(text, lit(LINK_PATTERN), 1)


def words(text: Column) -> Column:
    """Tokenize text into lowercase words. Markup is not stripped, so tag names count as words."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def adjacent_pairs(items: Column) -> Column:
    """Pair each array element with the next as ``struct<first, second>``."""
    num_pairs = greatest(size(items) - 1, lit(0))
    return arrays_zip(
        F.slice(items, 1, num_pairs).alias("first"),
        F.slice(items, 2, num_pairs).alias("second"),
    )
