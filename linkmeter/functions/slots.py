"""Time helpers for poll slots, days, months and the monthly burst allowance.

All calculations are epoch-based, so they are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmeter.functions.columns import ColumnOrName, reusable, integer_divide

SLOT_SECONDS = 300
HOUR_SECONDS = 3600
DAY_SECONDS = 86400
# A line may exceed its contract speed for five percent of the month.
BURST_SECONDS_PER_DAY = 4320

TimestampLike = datetime | str


def to_utc_datetime(ts: TimestampLike) -> datetime:
    """Convert a datetime or ISO string to a UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts)
    return ts.astimezone(timezone.utc) if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def from_epoch(seconds: int) -> datetime:
    return datetime.fromtimestamp(seconds, timezone.utc)


def collect_timestamp(df: DataFrame, agg_expr: Column) -> datetime | None:
    """Collect an aggregated timestamp at second precision, so filters using it can be pushed down."""
    (seconds,) = df.agg(F.unix_seconds(agg_expr)).first()
    return None if seconds is None else from_epoch(seconds)


@reusable
def floor_time(ts: ColumnOrName, seconds: int | Column) -> Column:
    epoch = F.unix_seconds(ts)
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(seconds)))


def floor_to_slot(ts: ColumnOrName) -> Column:
    """Round a timestamp down to the start of its five-minute poll slot."""
    return floor_time(ts, SLOT_SECONDS)


def floor_to_hour(ts: ColumnOrName) -> Column:
    return floor_time(ts, HOUR_SECONDS)


@reusable
def hour_of_day(ts: ColumnOrName) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return integer_divide(
        F.pmod(F.unix_seconds(ts), F.lit(DAY_SECONDS)), HOUR_SECONDS
    ).cast("int")


@reusable
def add_seconds(ts: ColumnOrName, seconds: int | Column) -> Column:
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("bigint") * 1_000_000
    )


@reusable
def seconds_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``earlier`` to ``later``."""
    return integer_divide(F.unix_micros(later) - F.unix_micros(earlier), 1_000_000)


@reusable
def day_of(ts: ColumnOrName, tz: str = "UTC") -> Column:
    """Calendar date in a zone such as ``Europe/Paris`` or ``+05:30``."""
    local_ts = ts if tz == "UTC" else F.from_utc_timestamp(ts, tz)
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(local_ts) / DAY_SECONDS).cast("int")
    )


@reusable
def month_of(ts: ColumnOrName, tz: str = "UTC") -> Column:
    return F.trunc(day_of(ts, tz), "month")


def billing_period(ts: ColumnOrName, start_day: int = 1, tz: str = "UTC") -> Column:
    """Return the start date of the monthly billing period, which begins at local midnight on ``start_day``."""
    if not 1 <= start_day <= 28:
        raise ValueError(
            f"start_day must be a day that every month has (1 to 28), not {start_day}"
        )
    return F.date_add(
        F.trunc(F.date_sub(day_of(ts, tz), start_day - 1), "month"), start_day - 1
    )


@reusable
def month_allowance(day: ColumnOrName) -> Column:
    """Return the burst allowance in seconds for the month containing ``day``."""
    return F.dayofmonth(F.last_day(day)).cast("bigint") * BURST_SECONDS_PER_DAY


def format_asctime(ts: ColumnOrName) -> Column:
    """Format a timestamp in UTC like C's ``asctime``: ``Fri Mar  1 03:55:00 2024``."""
    wall_clock = F.timestamp_add(
        "SECOND", F.unix_seconds(ts), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.concat_ws(
        " ",
        F.date_format(wall_clock, "EEE MMM"),
        F.lpad(F.date_format(wall_clock, "d"), 2, " "),
        F.date_format(wall_clock, "HH:mm:ss yyyy"),
    )
