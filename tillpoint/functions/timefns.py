"""Time parameters and time expressions.

Every "now" in the engine is an explicit ``as_of`` instant so results are
reproducible. Instants are timezone-aware UTC datetimes; they become Spark
timestamp literals that Catalyst can push into Parquet scans as plain ranges.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc

GRAINS = ("second", "minute", "hour", "day", "week", "month", "quarter", "year")


def instant(value: str | datetime | date) -> datetime:
    """Parse an instant given as text, a datetime or a date, as UTC."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=UTC)
    text = value.strip().replace("T", " ")
    if text.endswith("Z"):
        text = text[:-1]
    if text.endswith("UTC"):
        text = text[:-3].strip()
    parsed = datetime.fromisoformat(text)
    return parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)


def instant_lit(value: str | datetime | date) -> Column:
    """A timestamp literal for an instant."""
    return F.lit(instant(value))


def day_bounds(as_of: str | datetime) -> tuple[datetime, datetime]:
    """Start of as_of's UTC calendar day and the next midnight."""
    moment = instant(as_of)
    start = moment.replace(hour=0, minute=0, second=0, microsecond=0)
    return start, start + timedelta(days=1)


def epoch_millis(col: Column | str) -> Column:
    """Milliseconds since the epoch of a timestamp column."""
    return F.unix_millis(F.col(col) if isinstance(col, str) else col)


def truncate(grain: str, col: Column | str) -> Column:
    """Start of the UTC ``grain`` bucket holding each timestamp."""
    unit = grain.lower()
    if unit not in GRAINS:
        raise ValueError(f"unknown time grain {grain!r}; expected one of {GRAINS}")
    return F.date_trunc(unit, F.col(col) if isinstance(col, str) else col)
