"""Timestamp parsing, formatting and arithmetic.

All timestamps represent UTC and are stored as ``timestamp_ntz``. These functions do not depend on the session
time zone, so results are the same in every zone, including across daylight saving transitions.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    expr,
    floor,
    lit,
    make_dt_interval,
    replace,
    trunc,
    unix_micros,
    when,
)

from tillscope.functions.columns import column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Date, 'T' and time of day, with up to six fractional digits. A plain cast would also accept "2026" or "12345".
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp, returning null for malformed input or invalid dates such as 30 February."""
    text = column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def moment(value: str | date) -> Column:
    """Create a timestamp literal from a date, a datetime or the ISO-8601 string of either."""
    return lit(str(value)).cast("timestamp_ntz")


def interval_seconds(seconds: int) -> Column:
    """Create an interval literal that can be added to a timestamp."""
    return make_dt_interval(secs=lit(seconds))


def to_utc(timestamp: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return moment("1970-01-01") + expr("INTERVAL '0.000001' SECOND") * unix_micros(
        timestamp
    )


def to_day(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return column(timestamp).cast("date")


def to_week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return trunc(to_day(timestamp), "week")


def to_year_month(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return date_format(to_day(timestamp), "yyyy-MM")


def time_text(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO-8601 string that `parse_timestamp` accepts."""
    return replace(column(timestamp).cast("string"), lit(" "), lit("T"))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (column(end) - column(start)).cast("bigint")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return seconds since the Unix epoch, with microsecond precision."""
    return (column(timestamp) - moment("1970-01-01")).cast("decimal(18,6)")


def epoch_millis(timestamp: Column | str) -> Column:
    """Return milliseconds since the Unix epoch, rounded down."""
    return floor(epoch_seconds(timestamp) * 1000).cast("bigint")


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from 0001-01-01."""
    return call_function(
        "div",
        whole_seconds_between(moment("0001-01-01"), timestamp),
        lit(bucket_seconds),
    )
