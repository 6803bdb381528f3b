"""Date and timestamp expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    explode,
    hour,
    lit,
    make_dt_interval,
    sequence,
    trunc,
    when,
)

# Two-digit years at or above this pivot map to the 1900s, as in POSIX. Spark's "yy" maps all to the 2000s.
_FIRST_YEAR_OF_1900S = "69"
_READING_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\z"


def parse_day(text: Column) -> Column:
    """Parse a date of exactly six digits (``ddmmyy``), returning null if it is invalid."""
    day, month, year = (text.substr(start, 2) for start in (1, 3, 5))
    century = when(year >= _FIRST_YEAR_OF_1900S, "19").otherwise("20")
    iso_date = concat_ws("-", concat(century, year), month, day)
    return when(text.rlike(r"^\d{6}\z"), iso_date.try_cast("date"))


def parse_reading_time(text: Column) -> Column:
    """Parse a timestamp in the exact format ``yyyy-MM-dd HH:mm:ss.SSS``, returning null if it is invalid."""
    return when(text.rlike(_READING_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def truncate_to_month(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def format_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift times in a daylight-saving gap."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def explode_offsets(start: Column | int, end: Column | int) -> Column:
    """Generate one row per integer from ``start`` to ``end``, inclusive.

    Exploding a row into the days it covers turns a date-range join into an equi-join.
    """
    return explode(sequence(lit(start), lit(end)))
