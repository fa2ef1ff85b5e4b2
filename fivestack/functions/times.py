"""Helpers for UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

# Start times outside this range of epoch seconds are placeholders or invalid.
PLAUSIBLE_START = (1, 4_000_000_000)

# Supported timestamp range (years 1 to 9999) as inclusive bounds in epoch seconds.
EPOCH_SECONDS_RANGE = (-62135596800, 253402300799)


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for a UTC datetime."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def is_known_time(timestamp: Column) -> Column:
    """Return whether a timestamp is after the epoch, the feed's placeholder for unknown times."""
    return timestamp > timestamp_literal(EPOCH)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp."""
    return timestamp_literal(EPOCH) + seconds.cast("interval second")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole epoch seconds."""
    return (timestamp - timestamp_literal(EPOCH)).cast("interval second").cast("long")


def week_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start date of its week (Monday)."""
    return F.trunc(timestamp.cast("date"), "week")
