"""Time arithmetic that does not depend on the session time zone.

Stored times are instants (Spark TIMESTAMP). Calendar dates, hours and the
ISO text of the wire format are all taken in UTC, computed from epoch
microseconds so that a session configured for another zone gives the same
answer.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x

# Accepted wire timestamp text: ISO-8601 date and time with 'T' or a space,
# optional seconds with a fraction, and an optional 'Z' or offset of hours or hours and minutes.
ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
)
_ZONE_SUFFIX = r":\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)$"


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds, the fraction dropped (floor) before any subtraction."""
    ts = _c(ts)
    return F.unix_seconds(ts)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    ts = _c(ts)
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to the whole UTC hour."""
    ts = _c(ts)
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) in UTC."""
    ts = _c(ts)
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / F.lit(3600)).cast("int")


def weekday_iso(d: Column) -> Column:
    """ISO weekday of a date: 1 = Monday to 7 = Sunday."""
    d = _c(d)
    return (F.weekday(d) + F.lit(1)).cast("int")


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    d = _c(d)
    return F.date_sub(d, F.weekday(d))


def local_date(ts: Column, time_zone: Column) -> Column:
    """Calendar date of an instant in the given IANA zone (daylight saving applied).

    ``from_utc_timestamp`` yields the zone's wall-clock time encoded as a UTC
    instant, so its UTC date is the local date.
    """
    ts, time_zone = _c(ts), _c(time_zone)
    return utc_date(F.from_utc_timestamp(ts, time_zone))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_wall_clock(ts: Column) -> Column:
    """The instant as UTC wall-clock time without zone (TIMESTAMP_NTZ)."""
    ts = _c(ts)
    micros_of_day = F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY))
    return F.when(ts.isNotNull(), F.make_timestamp_ntz(
        F.year(utc_date(ts)), F.month(utc_date(ts)), F.dayofmonth(utc_date(ts)),
        F.floor(micros_of_day / F.lit(3_600_000_000)).cast("int"),
        F.floor(F.pmod(micros_of_day, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"),
        (F.pmod(micros_of_day, F.lit(60_000_000)).cast("decimal(16,0)")
         / F.lit(1_000_000)).cast("decimal(16,6)"),
    ))


def iso_text(ts: Column) -> Column:
    """UTC time as 'YYYY-MM-DDTHH:MM:SS.ffffff', the fraction omitted when zero."""
    ts = _c(ts)
    micros = F.unix_micros(ts)
    micros_of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    seconds_of_day = F.floor(micros_of_day / F.lit(1_000_000))
    fraction = F.pmod(micros, F.lit(1_000_000))
    whole = F.concat(
        utc_date(ts).cast("string"), F.lit("T"),
        _two(F.floor(seconds_of_day / F.lit(3600))), F.lit(":"),
        _two(F.floor(F.pmod(seconds_of_day, F.lit(3600)) / F.lit(60))), F.lit(":"),
        _two(F.pmod(seconds_of_day, F.lit(60))),
    )
    return F.when(fraction == 0, whole).otherwise(
        F.concat(whole, F.lit("."), F.lpad(fraction.cast("string"), 6, "0")))


def parse_iso_timestamp(text: Column) -> Column:
    """Read ISO-8601 date-and-time text as an instant; anything else is NULL.

    An offset or 'Z' converts to UTC; text without a zone is taken as UTC
    (a 'Z' is appended before the cast, so the session zone plays no part).
    Junk, bare epoch digits, dates without a time and empty text give NULL.
    """
    text = _c(text)
    valid = text.rlike(ISO_TIMESTAMP_PATTERN)
    zoned = F.when(text.rlike(_ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(valid, F.try_to_timestamp(F.regexp_replace(zoned, r"([+-]\d{2})$", "$1:00")))
