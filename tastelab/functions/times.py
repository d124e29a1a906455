"""Timestamp and date expressions. Calendar fields are derived from epoch time, so they are UTC in every session."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_DATE_AND_TIME = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"
_STRICT_TIMESTAMP = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?\z"
)
_MINUTE_WITHOUT_SECONDS = r"\A(.{10}[T ]\d\d:\d\d)(?!:)"
_PARTIAL_DATE = r"\A(?!0000)\d{4}(-\d\d){0,2}\z"


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if malformed or out of range."""
    with_seconds = F.regexp_replace(text, _MINUTE_WITHOUT_SECONDS, "$1:00")
    with_offset = (
        F.when(text.rlike(rf"{_DATE_AND_TIME}{_OFFSET}\z"), text)
        .when(with_seconds.rlike(rf"{_DATE_AND_TIME}{_OFFSET}\z"), with_seconds)
        .when(
            with_seconds.rlike(rf"{_DATE_AND_TIME}\z"),
            F.concat(with_seconds, F.lit("Z")),
        )
    )
    return with_offset.try_cast("timestamp")


def parse_strict_timestamp(text: Column) -> Column:
    """Like ``parse_instant``, but require seconds, at most six decimals, and ``Z``, ``+HH:mm`` or no offset."""
    return F.when(text.rlike(_STRICT_TIMESTAMP), parse_instant(text))


def parse_timestamp_or_fail(text: Column) -> Column:
    """Like ``parse_instant``, but fail the job on an unparseable timestamp. Null input still returns null."""
    parse_error = F.raise_error(F.format_string("Unreadable time '%s'.", text))
    return F.when(text.isNotNull(), F.coalesce(parse_instant(text), parse_error))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    return F.substring(utc_date(instant).cast("string"), 1, 7)


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR), 24).cast("int")


def utc_weekday(instant: Column | str) -> Column:
    """Return the UTC weekday of a timestamp, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(utc_date(instant))


def release_year(date: Column) -> Column:
    """Extract the year from a valid ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd`` date; otherwise return null."""
    return F.when(date.rlike(_PARTIAL_DATE), F.year(date.try_cast("date")))
