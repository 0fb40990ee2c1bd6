"""Age, date and timestamp expressions that are independent of the session time zone."""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ages use a fixed reference date by default, so reruns are reproducible.
DEFAULT_AS_OF = datetime.date(2026, 1, 1)
DAYS_PER_YEAR = 365.25
MAX_AGE = 120

# Age bucket labels mapped to their exclusive upper bounds.
AGE_BUCKETS = {
    "0-17": 18,
    "18-29": 30,
    "30-44": 45,
    "45-59": 60,
    "60-74": 75,
    "75+": MAX_AGE,
}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def age_in_years(birth_date: Column | str, as_of: datetime.date) -> Column:
    """Return the age in fractional years on `as_of`; negative if the birth date is later."""
    return F.datediff(F.lit(as_of.isoformat()), birth_date) / DAYS_PER_YEAR


def age_bucket(age: Column) -> Column:
    """Return the age bucket label, or null if the age is missing or out of range."""
    label = F.coalesce(
        *(F.when(age < upper, bucket) for bucket, upper in AGE_BUCKETS.items())
    )
    return F.when(age >= 0, label)


def date_literal(day: datetime.date | str | None) -> Column:
    """Build a date literal from a date, an ISO string or None."""
    return F.lit(None if day is None else str(day)).cast("date")


def on_dates(
    dates: Iterable[datetime.date | str], column: str = "ingest_date"
) -> Column:
    """Check whether a date column is in `dates`, given as date objects or ISO strings."""
    return F.col(column).isin([str(day) for day in dates])


def received_on(dates: Iterable[datetime.date | str]) -> Column:
    """Check whether `received_at` falls on any of `dates`.

    Unlike a filter on the derived `ingest_date`, these range predicates and their negation are
    pushed down to the Parquet scan, which can then skip files for other dates.
    """
    starts = {datetime.date.fromisoformat(str(day)) for day in dates}
    ends = {day + datetime.timedelta(1) for day in starts}
    predicates = (
        f"received_at >= TIMESTAMP_NTZ '{start}' AND received_at < TIMESTAMP_NTZ '{end}'"
        for start, end in zip(sorted(starts - ends), sorted(ends - starts))
    )
    return F.expr(" OR ".join(predicates) or "false")


def utc_from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def utc_to_micros(column: str) -> Column:
    """Invert `utc_from_micros`. Avoids `timestampdiff`, which uses the session time zone."""
    return F.expr(f"(`{column}` - {_EPOCH}) DIV INTERVAL '0.000001' SECOND")


def utc_now() -> Column:
    """Return the current query's start time as a TIMESTAMP_NTZ in UTC."""
    return utc_from_micros(F.unix_micros(F.current_timestamp()))


def format_seconds(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ as `yyyy-MM-dd HH:mm:ss`.

    `date_format` uses the session time zone and would shift times in a daylight-saving gap.
    """
    return F.substring_index(timestamp.cast("string"), ".", 1)
