"""UTC time arithmetic on epoch microseconds, so results are the same in every session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    nullif,
    pmod,
    substr,
    timestamp_micros,
    unix_micros,
    when,
)

from postpulse.functions.numbers import floor_div

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_ISO_MINUTE_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d{1,9})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_micros(span: timedelta) -> int:
    """The length of a span in whole microseconds."""
    return span // timedelta(microseconds=1)


def to_interval_string(span: timedelta) -> str:
    """A span in the notation that windows, watermarks and triggers take."""
    return f"{to_micros(span)} microseconds"


def as_utc(moment: datetime) -> datetime:
    """The same moment in UTC. A datetime without a zone is taken to be UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def instant(moment: datetime) -> Column:
    """A timestamp constant that does not depend on the zone of the machine."""
    return timestamp_micros(lit(to_micros(as_utc(moment) - EPOCH)))


def time_bucket(time: Column | str, size: timedelta) -> Column:
    """The number of the epoch-aligned period of length `size` that holds `time`."""
    return floor_div(unix_micros(time), to_micros(size))


def time_bucket_start(number: Column, size: timedelta) -> Column:
    """The first instant of a period numbered by `slot`."""
    return timestamp_micros(number.cast("bigint") * to_micros(size))


def floor_time(time: Column | str, size: timedelta) -> Column:
    """Cut a time down to a whole millisecond, minute, hour or any other period."""
    since_epoch = unix_micros(time)
    return timestamp_micros(since_epoch - pmod(since_epoch, lit(to_micros(size))))


def shift_time(time: Column | str, span: timedelta) -> Column:
    """Move a time by elapsed time, whatever daylight saving does to the wall clock."""
    return timestamp_micros(unix_micros(time) + to_micros(span))


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole microseconds from one time to another."""
    return unix_micros(later) - unix_micros(earlier)


def utc_day(time: Column | str) -> Column:
    """The UTC date of a time."""
    return date_from_unix_date(time_bucket(time, DAY).cast("int"))


def utc_hour_of_day(time: Column | str) -> Column:
    """The UTC clock hour of a time, 0 to 23."""
    return pmod(time_bucket(time, HOUR), lit(24)).cast("int")


def parse_iso(text: Column) -> Column:
    """Read an ISO date and time; anything else gives null.

    Seconds and zone are optional, no zone means UTC, and digits beyond microseconds are cut. The shape is checked
    first because a plain cast also accepts a bare year or a bare time.
    """
    zone_after_minutes = coalesce(nullif(substr(text, lit(17)), lit("")), lit("Z"))
    complete = (
        when(
            text.rlike(rf"{_ISO_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"),
            concat(text, lit("Z")),
        )
        .when(
            text.rlike(
                rf"{_ISO_MINUTE_PATTERN}{_SECONDS_PATTERN}{_TIMEZONE_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"{_ISO_MINUTE_PATTERN}{_TIMEZONE_PATTERN}?\z"),
            concat(text.substr(1, 16), lit(":00"), zone_after_minutes),
        )
    )
    return complete.try_cast("timestamp")
