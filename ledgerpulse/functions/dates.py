"""Calendar arithmetic on timestamps without a time zone (`timestamp_ntz`).

Values are never converted to zoned timestamps, so results do not depend on the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp resolution: "strictly after t" is the same as "at or after t + TICK".
TICK = timedelta(microseconds=1)
EPOCH = datetime(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal; a date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def month_start(time: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(time), "month")


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def day_index(time: Column | str) -> Column:
    """Return the number of days since 1970-01-01."""
    return F.unix_date(F.to_date(time)).cast("long")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of calendar days from `start` to `end`."""
    return F.datediff(end, start).cast("long")


def month_boundaries(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of month boundaries crossed: 31 January to 1 February is 1."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast(
        "long"
    )


def hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of hour boundaries crossed: 10:59 to 11:01 is 1."""
    return days_between(start, end) * 24 + F.hour(end) - F.hour(start)


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole hours elapsed: 10:59 to 11:01 is 0."""
    return (_to_column(end) - _to_column(start)).cast("interval hour").cast("long")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds as a decimal with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


HOUR_MODES = {"boundary": hour_boundaries, "elapsed": elapsed_hours}


def hours_between(
    start: Column | str, end: Column | str, mode: str = "boundary"
) -> Column:
    """Count the hours from `start` to `end` using one of the `HOUR_MODES`."""
    if mode not in HOUR_MODES:
        raise ValueError(f"hour mode must be one of {sorted(HOUR_MODES)}, not {mode!r}")
    return HOUR_MODES[mode](start, end)


def month_starts(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of `start` to that of `end`, inclusive."""
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(month // 12, month % 12 + 1, 1) for month in months]
