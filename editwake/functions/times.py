"""Helpers for UTC timestamps stored as TIMESTAMP_NTZ.

Spark's casts, `date_trunc` and `timestampdiff` use the session time zone and shift values around
daylight-saving transitions. These functions are independent of the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    expr,
    format_string,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

from editwake.schemas import TIMESTAMP, TIMESTAMP_NTZ

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_PLAIN_UTC_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z?\z"
_ISO_TIME = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)[Tt ](\d\d):?(\d\d)"
    r"(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(?:[Zz]|([+-]\d\d(?::?\d\d)?))?\z"
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def to_micros(time: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    microsecond = expr("INTERVAL '0.000001' SECOND")
    return call_function("div", _to_column(time) - _epoch(), microsecond)


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a TIMESTAMP_NTZ."""
    return timestamp_add("MICROSECOND", micros, _epoch())


def to_utc(instant: Column | str) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return from_micros(unix_micros(instant))


def to_instant(time: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to a TIMESTAMP."""
    return timestamp_micros(to_micros(time))


def utc_literal(dt: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal in UTC. A naive `dt` is assumed to be UTC."""
    naive_utc = dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt
    return lit(naive_utc.isoformat()).cast(TIMESTAMP_NTZ)


def add_micros(time: Column | str, micros: Column | int) -> Column:
    """Add a number of microseconds to `time`."""
    return timestamp_add("MICROSECOND", lit(micros), time)


def floor_divide(micros: Column, unit: int) -> Column:
    """Divide `micros` by `unit` using exact floor division."""
    return call_function("div", micros - pmod(micros, lit(unit)), lit(unit))


def truncate_time(time: Column | str, unit: int) -> Column:
    """Truncate `time` to the start of its UTC minute, hour or other `unit`."""
    micros = to_micros(time)
    return from_micros(micros - pmod(micros, lit(unit)))


def day_of(time: Column | str) -> Column:
    """Return the UTC date of a TIMESTAMP_NTZ."""
    return _to_column(time).cast("date")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date and time into UTC, returning null for any other input.

    Offsets are applied, and a missing zone defaults to UTC. Spark's cast is too lenient on its
    own: it accepts a bare year, and fills in today's date for a time-only string.
    """
    seconds, fraction, offset = (
        regexp_extract(text, _ISO_TIME, group) for group in (6, 7, 8)
    )
    normalized = format_string(
        "%s:%s.%s0UTC%s",
        regexp_replace(text, _ISO_TIME, "$1-$2-$3T$4:$5"),
        lpad(seconds, 2, "0"),
        fraction,
        offset,
    )
    return when(text.rlike(_PLAIN_UTC_TIME), text.try_cast(TIMESTAMP_NTZ)).when(
        text.rlike(_ISO_TIME), to_utc(normalized.try_cast(TIMESTAMP))
    )


def format_iso_time(time: Column | str, keep_fraction: bool = True) -> Column:
    """Format a TIMESTAMP_NTZ in UTC as ISO 8601, e.g. `2024-09-02T08:05:00Z`."""
    text = replace(_to_column(time).cast("string"), lit(" "), lit("T"))
    return concat(text if keep_fraction else substring_index(text, ".", 1), lit("Z"))
