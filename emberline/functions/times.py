"""Column expressions for timestamps and logical dates.

Timestamps are timezone-naive, and none of these expressions depends on the session time zone. That
rules out `date_format`, `date_trunc` and `unix_timestamp` on timestamps, because they convert
through the session time zone and shift values that fall in its daylight-saving gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    lpad,
    month,
    substring,
    try_to_date,
    unix_date,
    when,
    year,
)

# Timestamp and date formats used in files and file names.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
COMPACT_DATE_FORMAT = "yyyyMMdd"

# UTC offset of the plant's local time, in hours.
PLANT_UTC_OFFSET = 9

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_COMPACT_DATE_PATTERN = r"\A(?!0000)\d{8}\z"
_EPOCH = datetime(1970, 1, 1)


def time_literal(dt: datetime) -> Column:
    """Return `dt` as a `timestamp_ntz` literal."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def is_valid_timestamp(text: Column) -> Column:
    """Return whether `text` is a valid timestamp that exactly matches `TIME_FORMAT`; never null."""
    return text.rlike(_TIME_PATTERN) & text.try_cast("timestamp_ntz").isNotNull()


def parse_time(text: Column) -> Column:
    """Parse `text` as a timestamp; null unless `is_valid_timestamp(text)`."""
    return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_time(ts: Column) -> Column:
    """Format `ts` as `TIME_FORMAT`, truncating fractional seconds."""
    return substring(ts.cast("string"), 1, len(TIME_FORMAT))


def add_seconds(ts: Column, seconds: Column | int) -> Column:
    """Add a signed number of seconds to `ts`."""
    return ts + expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("long")


def epoch_seconds(ts: Column) -> Column:
    """Return the whole seconds from the Unix epoch to `ts`, without time zone conversion."""
    return seconds_between(time_literal(_EPOCH), ts)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of `epoch_seconds`."""
    return add_seconds(time_literal(_EPOCH), seconds)


def epoch_period(ts: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing `ts`, counted from the Unix epoch."""
    return floor(epoch_seconds(ts) / period_seconds)


def epoch_hour(ts: Column) -> Column:
    """Return the index of the hour containing `ts`, counted from the Unix epoch."""
    return unix_date(ts.cast("date")).cast("long") * 24 + hour(ts)


def hour_start(ts: Column) -> Column:
    """Truncate `ts` to the start of the hour."""
    return from_epoch_seconds(epoch_period(ts, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def to_utc(local_ts: Column, utc_offset: int = PLANT_UTC_OFFSET) -> Column:
    """Convert `local_ts` to UTC from a time zone that is `utc_offset` hours ahead."""
    return add_seconds(local_ts, -utc_offset * SECONDS_PER_HOUR)


def logical_date(
    local_ts: Column, starts_at_hour: int = 0, utc_offset: int = PLANT_UTC_OFFSET
) -> Column:
    """Return the logical date of `local_ts`, for days that begin at `starts_at_hour` UTC."""
    return to_utc(local_ts, utc_offset + starts_at_hour).cast("date")


def shift_date(day: Column, days: int) -> Column:
    """Add a signed number of calendar days to `day`."""
    return date_add(day, days)


def format_compact_date(day: Column) -> Column:
    """Format `day` as `yyyyMMdd` for file names. Arithmetic is much cheaper than `date_format`."""
    date_int = year(day) * 10_000 + month(day) * 100 + dayofmonth(day)
    return lpad(date_int.cast("string"), len(COMPACT_DATE_FORMAT), "0")


def parse_compact_date(label: Column) -> Column:
    """Parse a file name's `yyyyMMdd` label as a date; null if invalid."""
    return when(
        label.rlike(_COMPACT_DATE_PATTERN), try_to_date(label, COMPACT_DATE_FORMAT)
    )
