"""Date and time expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    datediff,
    hour,
    lit,
    month,
    timestamp_add,
    trunc,
    when,
    year,
)

from macrofund.schemas import DATE, LONG, TIME

_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast(DATE))


def date_literal(day: date) -> Column:
    """Return a date literal. `lit` cannot handle years below 1000, which report typos can produce."""
    return lit(day.isoformat()).cast(DATE)


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return year(day) * 12 + month(day)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would shift hours in a daylight saving gap."""
    return timestamp_add("HOUR", hour(timestamp), timestamp.cast(DATE).cast(TIME))


def day_bit(day: Column | str, period_start: Column | str) -> Column:
    """Return the bit for `day` in a bitmask of the days in its week or month."""
    return call_function("shiftleft", lit(1).cast(LONG), datediff(day, period_start))


def audit_timestamp(run_at: datetime | None = None) -> Column:
    """Return a job's audit timestamp, defaulting to the current UTC time.

    The value is a literal, so it stays the same across task retries.
    """
    run_at = run_at or datetime.now(UTC).replace(tzinfo=None)
    return lit(run_at.isoformat()).cast(TIME)
