"""UTC time arithmetic that does not depend on the session's time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywake.functions import ColumnOrName, as_column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_ms(dt: datetime) -> float:
    """Convert a datetime to epoch milliseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) / timedelta(milliseconds=1)


def epoch_ms_to_timestamp(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, truncating fractional milliseconds."""
    return F.timestamp_millis(as_column(millis).cast("long"))


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds elapsed from `start` to `end`."""
    return F.unix_millis(end) - F.unix_millis(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed whole seconds, truncated after subtracting: 0.9 s to 2.1 s gives 1."""
    return (millis_between(start, end) / SECOND_MS).cast("long")


def period_index(timestamp: ColumnOrName, width_ms: int) -> Column:
    """Return the index of a timestamp's fixed-width period, counted from the Unix epoch."""
    return F.floor(F.unix_millis(timestamp) / width_ms)


def period_start(timestamp: ColumnOrName, width_ms: int) -> Column:
    """Round a timestamp down to a multiple of `width_ms`."""
    return F.timestamp_millis(period_index(timestamp, width_ms) * width_ms)


def period_range_filter(df: DataFrame, time_col: str, width_ms: int) -> Column:
    """Build a filter spanning `df`'s first to last period, with literal bounds for file pruning."""
    first, last = df.agg(
        *(agg_fn(period_index(time_col, width_ms)) for agg_fn in (F.min, F.max))
    ).first()
    if first is None:
        return F.lit(False)
    bounds = (
        F.timestamp_millis(F.lit(ms))
        for ms in (first * width_ms, (last + 1) * width_ms - 1)
    )
    return F.col(time_col).between(*bounds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY_MS).cast("int"))


def activity_date(timestamp: ColumnOrName = "observed_at") -> Column:
    """Return the UTC date of a timestamp, aliased as `activity_date` for daily summaries."""
    return utc_date(timestamp).alias("activity_date")
