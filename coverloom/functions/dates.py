"""Date and time helpers. Timestamps are timezone-naive UTC; the session time zone is never used."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_key(date_col: str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def month_name(date_col: Column | str) -> Column:
    """Return the full English month name of a date."""
    return F.date_format(date_col, "MMMM")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return F.expr(f"double(CAST({end_col} - {start_col} AS decimal(20,6)))")


def epoch_millis(timestamp_col: str) -> Column:
    """Convert a timestamp to whole milliseconds since the Unix epoch."""
    epoch_seconds = (
        f"CAST({timestamp_col} - timestamp_ntz '1970-01-01' AS decimal(20,6))"
    )
    return F.expr(f"bigint(floor({epoch_seconds} * 1000))")


def format_iso_millis(timestamp_col: str) -> Column:
    """Format a timestamp as ISO 8601, truncated to milliseconds: ``2026-01-31T09:05:00.250Z``."""
    iso_seconds = f"replace(substr(string({timestamp_col}), 1, 19), ' ', 'T')"
    return F.expr(
        f"concat({iso_seconds}, '.', rpad(substr(string({timestamp_col}), 21), 3, '0'), 'Z')"
    )
