"""Helpers for archive timestamps and calendar months. All are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 24 * 60 * 60
_ARCHIVE_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"
)


def parse_archive_timestamp(text: Column) -> Column:
    """The instant of a real time written exactly like ``2024-07-01T12:00:00Z``, else null."""
    return F.when(text.rlike(_ARCHIVE_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_archive_date(text: Column) -> Column:
    """Return the UTC date of a timestamp accepted by :func:`parse_archive_timestamp`, otherwise null."""
    return F.when(
        text.rlike(_ARCHIVE_TIMESTAMP_PATTERN),
        F.substring(text, 1, 10).try_cast("date"),
    )


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def format_month(date: Column | str) -> Column:
    """Format a date as year and month, e.g. ``2024-01``."""
    return F.substring_index(month_start(date).cast("string"), "-", 2)


def current_timestamp_literal() -> Column:
    """Return the current time as a literal, so multiple writes in one run can share the same timestamp."""
    return F.lit(datetime.now(UTC))
