"""Timestamp parsing, formatting and bucketing.

All calculations use epoch microseconds, so results do not depend on the session or system time
zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Accepted timestamp formats: strict for the event table, lenient for the status job.
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_OF_DAY = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_STRICT_TIMESTAMP_PATTERN = rf"\A{_DATE}(?:{_TIME_OF_DAY}(?:Z|[+-]\d{{2}}:\d{{2}})?)?\z"
_LENIENT_TIMESTAMP_PATTERN = (
    rf"\A{_DATE}(?:{_TIME_OF_DAY}(?:Z|[+-]\d{{2}}(?::?\d{{2}})?)?)?\z"
)
_DATE_LENGTH = len("2000-01-01")


def parse_timestamp_strict(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[(T| )HH:mm:ss[.f...][Z|(+|-)HH:mm]]``, returning null for other input.

    The offset defaults to UTC and the time to midnight. Sub-microsecond digits are truncated.
    """
    return F.when(text.rlike(_STRICT_TIMESTAMP_PATTERN), _parse_iso_timestamp(text))


def parse_timestamp_lenient(text: Column) -> Column:
    """Parse like :func:`parse_timestamp_strict`, also accepting ``(+|-)HH[mm]`` offsets."""
    return F.when(text.rlike(_LENIENT_TIMESTAMP_PATTERN), _parse_iso_timestamp(text))


def _parse_iso_timestamp(text: Column) -> Column:
    time_part = F.substr(text, F.lit(_DATE_LENGTH + 1))
    has_offset = (
        time_part.contains("+") | time_part.contains("-") | time_part.endswith("Z")
    )
    suffix = F.when(has_offset, "").when(time_part == "", "T00:00:00Z").otherwise("Z")
    return F.concat(text, suffix).try_cast("timestamp")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Serialize a timestamp in the wire format ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00``."""
    micros = F.unix_micros(timestamp)

    def format_field(unit: int, modulus: int, width: int) -> Column:
        return F.lpad(
            floor_div(F.pmod(micros, F.lit(modulus)), unit).cast("string"), width, "0"
        )

    time_part = F.concat_ws(
        ":",
        format_field(HOUR, DAY, 2),
        format_field(MINUTE, HOUR, 2),
        format_field(SECOND, MINUTE, 2),
    )
    date_part = utc_date(timestamp).cast("string")
    return F.concat(
        date_part,
        F.lit("T"),
        time_part,
        F.lit("."),
        format_field(1, SECOND, 6),
        F.lit("+00:00"),
    )


def job_clock(clock: datetime | None = None) -> Column:
    """Return the current timestamp, or ``clock`` if given. A naive ``clock`` is treated as UTC."""
    if clock is None:
        return F.current_timestamp()
    aware_dt = clock if clock.tzinfo else clock.replace(tzinfo=UTC)
    return timestamp_literal((aware_dt - _EPOCH) // timedelta(microseconds=1))


def timestamp_literal(micros: int) -> Column:
    """Convert epoch microseconds to a timestamp literal that supports predicate pushdown."""
    return F.timestamp_micros(F.lit(micros))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact 64-bit integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def to_period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the period of length ``period_micros`` that contains the timestamp."""
    return floor_div(F.unix_micros(timestamp), period_micros)


def ceil_period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the first period that starts at or after the timestamp."""
    return floor_div(F.unix_micros(timestamp) + (period_micros - 1), period_micros)


def period_start(period_index: Column, period_micros: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_micros(period_index.cast("long") * period_micros)


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert days since the epoch to a UTC date."""
    return F.date_from_unix_date(epoch_day.cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_day_to_date(to_period_index(timestamp, DAY))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return period_start(to_period_index(timestamp, HOUR), HOUR)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def local_hour(timestamp: Column | str, time_zone: Column) -> Column:
    """Return the timestamp's hour of day (0 to 23) in ``time_zone``."""
    hour_index = to_period_index(F.from_utc_timestamp(timestamp, time_zone), HOUR)
    return F.pmod(hour_index, F.lit(24)).cast("int")


def local_weekday(timestamp: Column | str, time_zone: Column) -> Column:
    """Return the timestamp's ISO weekday (1 = Monday, 7 = Sunday) in ``time_zone``."""
    return F.weekday(utc_date(F.from_utc_timestamp(timestamp, time_zone))) + 1
