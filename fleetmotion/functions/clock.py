"""Epoch time arithmetic in UTC, regardless of the session or system time zone.

A faulty clock can report any 64-bit value. Results that would overflow are null, so that a single
invalid reading cannot fail a job.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetmotion.functions.values import ColumnOrName, as_column

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_SECONDS = 3_600
DAY_SECONDS = 24 * HOUR_SECONDS
DAY_US = DAY_SECONDS * SECOND_US

# Loggers sample at 20 Hz; 1.5 times the nominal interval is the threshold for a dropped sample.
NOMINAL_STEP_US = 50_000
MAX_STEP_US = 75_000


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers exactly, rounding down so that times before 1970 are handled correctly."""
    value = as_column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def epoch_second(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to epoch seconds, rounding down."""
    return floor_div(micros, SECOND_US)


def period_start(micros: ColumnOrName, period_us: int) -> Column:
    """Return the start timestamp of the epoch-aligned period that contains ``micros``."""
    return F.timestamp_micros(F.try_subtract(micros, F.pmod(micros, F.lit(period_us))))


def second_start(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp truncated to the second."""
    return period_start(micros, SECOND_US)


def from_epoch_second(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.timestamp_micros(F.try_multiply(seconds, F.lit(SECOND_US)))


def second_text(micros: ColumnOrName) -> Column:
    """Format epoch microseconds as ``yyyy-MM-dd HH:mm:ss.000``, truncated to the second."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamp = F.timestamp_add("SECOND", F.unix_seconds(second_start(micros)), epoch)
    return F.concat(timestamp.cast("string"), F.lit(".000"))
