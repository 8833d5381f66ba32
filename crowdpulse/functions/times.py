"""Time expressions based on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    count,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

# All durations in this library are integer microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Sentinel end for open-ended intervals: about 73,000 years out, with headroom to avoid overflow.
MAX_END_MICROS = 2**61

_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_ISO_TIME = rf"\A(?!0000)\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{{1,6}})?{_ZONE}?\z"


def as_interval(duration: int) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration} microseconds"


def floor_to(value: Column, step: int | Column) -> Column:
    """Round `value` towards negative infinity to a multiple of `step`."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def bucket_start(ts: Column | str, width: int) -> Column:
    """Return the start of the epoch-aligned bucket containing a timestamp."""
    return timestamp_micros(floor_to(unix_micros(ts), width))


def add_micros(ts: Column | str, duration: int | Column) -> Column:
    """Add elapsed microseconds to a timestamp, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(ts) + duration)


def elapsed_micros(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the microseconds elapsed from `start_ts` to `end_ts`."""
    return unix_micros(end_ts) - unix_micros(start_ts)


def mean_seconds(duration: Column) -> Column:
    """Aggregate durations to their mean in seconds, using an exact, order-independent sum."""
    return (
        F.sum(duration.cast("decimal(20,0)")).cast("double") / count(duration) / SECOND
    )


def end_micros(end_ts: Column | str) -> Column:
    """Convert an interval end to microseconds, mapping null (open-ended) to `MAX_END_MICROS`."""
    return coalesce(unix_micros(end_ts), lit(MAX_END_MICROS))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor_div(unix_micros(ts), DAY).cast("int"))


def names_zone(text: Column) -> Column:
    """Return whether a valid ISO-8601 string ends in `Z` or a UTC offset."""
    return text.endswith("Z") | substring(text, -6, 1).isin("+", "-")


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 string to a timestamp, returning null instead of raising on invalid input.

    Accepts the formats that senders use: `yyyy-MM-ddTHH:mm:ss`, up to six optional fractional
    digits, and an optional `Z` or offset. The time zone defaults to UTC. The regex rejects looser
    formats that a cast would accept, and the cast rejects nonexistent dates.
    """
    zoned_text = when(names_zone(text), text).otherwise(concat(text, lit("Z")))
    return when(text.rlike(_ISO_TIME), zoned_text.try_cast("timestamp"))


def format_time(ts: Column | str) -> Column:
    """Format a timestamp in UTC with six fractional digits and no zone suffix.

    The result round-trips through `parse_time`.
    """
    micros = unix_micros(ts)
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    datetime_str = timestamp_add("SECOND", floor_div(micros, SECOND), epoch).cast(
        "string"
    )
    fraction = lpad(pmod(micros, lit(SECOND)).cast("string"), 6, "0")
    return concat(replace(datetime_str, lit(" "), lit("T")), lit("."), fraction)
