"""UTC date and time arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_format,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
)

MICROS = 1_000_000
HOUR_S = 3600
DAY_S = 86_400


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    dividend = col(dividend) if isinstance(dividend, str) else dividend
    divisor_col = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor_col), divisor_col)


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of `seconds` between the Unix epoch and the timestamp."""
    return floor_div(unix_micros(timestamp), seconds * MICROS)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds`."""
    return timestamp_seconds(period_index(timestamp, seconds) * seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY_S).cast("int"))


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC."""
    epoch = expr("timestamp_ntz'1970-01-01 00:00:00'")
    return date_format(
        timestamp_add("MICROSECOND", unix_micros(timestamp), epoch), pattern
    )
