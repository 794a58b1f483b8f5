"""Wall-clock time expressions that are independent of the session time zone.

Reading timestamps are ``TIMESTAMP_NTZ``. Several built-ins (``date_trunc``, ``date_format``,
``timestamp_diff``) first convert such values to the session time zone, which shifts any time that
falls in a daylight-saving gap. These expressions avoid all such conversions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Accepted formats: a date, then optionally HH:MM, then optionally seconds with a fraction and a
# zone. Spark's cast is much more lenient and accepts, for example, a bare year or one-digit fields.
READABLE_TIME = (
    r"^ *+(?!0000)\d\d\d\d-\d\d-\d\d"
    r"(?:[ T]\d\d:\d\d"
    r"(?::\d\d(?:\.\d{1,6}+)?+(?:Z|[+-](?:0\d|1[0-4]):[0-5]\d)?+)?+)?+"
    r" *+\z"
)


def parse_timestamp(text: Column, strict: bool = False) -> Column:
    """Parse a logger timestamp as wall-clock time, ignoring any time zone suffix.

    Malformed strings and invalid dates return null, or fail the job if ``strict`` is set.
    """
    is_well_formed = _matches_timestamp_format(text) | text.rlike(READABLE_TIME)
    parsed = F.when(is_well_formed, text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    error_message = F.concat(
        F.lit("Unreadable time: "), F.coalesce(text, F.lit("null"))
    )
    return F.coalesce(parsed, F.raise_error(error_message))


def _matches_timestamp_format(text: Column) -> Column:
    """Check for the separators of a timestamp ending in whole seconds, a Z, or milliseconds.

    This is a fast path for common formats. The cast validates the fields between the separators,
    so these strings can skip the regex, which is more expensive than the cast.
    """
    length = F.octet_length(text)

    def byte_at(position: int) -> Column:
        return F.substring(text.cast("binary"), position, 1)

    def is_digit(position: int) -> Column:
        return byte_at(position).between(b"0", b"9")

    has_millis = (
        (length == 23)
        & (byte_at(20) == b".")
        & is_digit(21)
        & is_digit(22)
        & is_digit(23)
    )
    has_valid_suffix = (
        (length == 19) | (length == 20) & (byte_at(20) == b"Z") | has_millis
    )
    has_date_prefix = (byte_at(1) > b"0") & (byte_at(5) == b"-") & (byte_at(8) == b"-")
    return (
        has_valid_suffix
        & has_date_prefix
        & (byte_at(14) == b":")
        & (byte_at(17) == b":")
        & is_digit(19)
    )


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.make_dt_interval(hours=F.lit(count))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, _microsecond_interval())


def to_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00 wall-clock time."""
    return micros_between(_epoch(), time)


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return _epoch() + _microsecond_interval() * micros


def hour_number(time: Column) -> Column:
    """Return the index of the clock hour containing ``time``, counted from 1970-01-01 00:00."""
    return F.unix_date(time.cast("date")).cast("long") * 24 + F.hour(time)


def micros_of_day(time: Column) -> Column:
    """Return the number of microseconds since midnight."""
    return F.pmod(to_micros(time), F.lit(MICROS_PER_DAY))


def _microsecond_interval() -> Column:
    return F.expr("INTERVAL 1 MICROSECOND")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
