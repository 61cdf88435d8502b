"""Date and time helpers for UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    month,
    timestamp_add,
    trunc,
    unix_micros,
    year,
)

from cupel.functions.columns import ColumnOrName, as_column

_EPOCH = datetime(1970, 1, 1)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    return to_naive_utc(datetime.now(UTC))


def timestamp(dt: datetime) -> Column:
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat(' ')}'")


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL '{duration.total_seconds():f}' SECOND")


def to_utc_ntz(ts: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(ts), timestamp(_EPOCH))


def current_utc_timestamp() -> Column:
    """Return the current UTC time, evaluated once per query or streaming micro-batch."""
    return to_utc_ntz(current_timestamp())


def truncate_to_day(ts: ColumnOrName) -> Column:
    return as_column(ts).cast("date")


def truncate_to_month(ts: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(ts), "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months between two dates; 0 within the same month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(19,6)")


def epoch_micros(ts: ColumnOrName) -> Column:
    return (seconds_between(timestamp(_EPOCH), ts) * 1_000_000).cast("bigint")
