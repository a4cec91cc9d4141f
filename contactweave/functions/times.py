"""Times in this library are clock times without a zone, and travel through Python as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_timestamp_ntz(text: str | None) -> Column:
    """The time that a text like ``2025-10-01 00:00:00`` names. Unlike a ``datetime``, no zone can shift it."""
    return F.lit(text).cast("timestamp_ntz")


def hour_start(time: Column | str) -> Column:
    """The beginning of the hour. ``date_trunc`` would go through the session's zone and its missing hours."""
    return F.make_timestamp_ntz(
        F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0)
    )
