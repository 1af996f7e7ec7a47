"""UTC time bucketing and ISO 8601 conversion, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    replace,
    rpad,
    timestamp_micros,
    unix_micros,
    when,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def time_bucket(ts: Column, bucket_micros: int) -> Column:
    """Return the index of the fixed-width bucket containing ``ts``, counted from the Unix epoch."""
    micros = unix_micros(ts)
    return call_function(
        "div", micros - pmod(micros, lit(bucket_micros)), lit(bucket_micros)
    )


def utc_day(ts: Column) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def day_start(day: date) -> Column:
    """Return the start of ``day`` in UTC as a literal that supports predicate pushdown."""
    return lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def hour_start(ts: Column) -> Column:
    """Truncate ``ts`` to the hour."""
    return timestamp_micros(time_bucket(ts, HOUR) * HOUR)


def day_part(ts: Column) -> Column:
    """Return 'morning' before noon, 'afternoon' before 18:00, and 'evening' otherwise."""
    hour = pmod(time_bucket(ts, HOUR), lit(24))
    return (
        when(hour < 12, "morning")
        .when(hour < 18, "afternoon")
        .when(hour < 24, "evening")
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def iso_text(ts: Column) -> Column:
    """Text like 2025-01-31T08:05:09.120000, without the fraction when it is zero."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_text = (epoch + expr("INTERVAL 1 MICROSECOND") * unix_micros(ts)).cast("string")
    # The cast drops trailing zeros from the fractional seconds.
    width = when(unix_micros(ts) % SECOND == 0, 19).otherwise(26)
    return replace(rpad(utc_text, width, "0"), lit(" "), lit("T"))


def parse_iso(text: Column) -> Column:
    """Parse the :func:`iso_text` format with up to six fractional digits, returning null if invalid."""
    return when(text.rlike(_ISO_PATTERN), concat(text, lit("Z")).try_cast("timestamp"))
