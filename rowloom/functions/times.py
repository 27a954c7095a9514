"""Helpers for ``timestamp_ntz`` columns, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_literal(text: str) -> Column:
    """Parse an ISO timestamp into a literal, truncating to microsecond precision."""
    parsed = datetime.fromisoformat(text)
    if parsed.tzinfo is not None:
        raise ValueError(f"Expected a time without a zone, not {text!r}")
    return F.lit(parsed.isoformat(sep=" ")).cast("timestamp_ntz")


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add seconds, which may be fractional, to a timestamp."""
    return timestamp + F.expr("INTERVAL 1 SECOND") * seconds


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp in UTC."""
    return add_seconds(time_literal("1970-01-01"), seconds)


def format_micros(timestamp: Column) -> Column:
    """Format a timestamp with microseconds, e.g. '2024-01-15 15:36:00.000000'.

    ``date_format`` would convert through the session time zone and shift timestamps in a DST gap.
    """
    with_fraction = F.substring_index(
        F.concat(timestamp.cast("string"), F.lit(".0")), ".", 2
    )
    fraction = F.rpad(F.substring_index(with_fraction, ".", -1), 6, "0")
    return F.concat(F.substring_index(with_fraction, ".", 1), F.lit("."), fraction)


def quarter_start(timestamp: Column) -> Column:
    """Return the first day of the calendar quarter."""
    return F.trunc(timestamp.cast("date"), "quarter")
