"""Calendar fields of trip times and run instants, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def iso_week(ts: Column) -> Column:
    """ISO week number, 1-53, weeks starting on Monday, without the year."""
    return F.weekofyear(ts).cast("int")


def iso_year(ts: Column) -> Column:
    """ISO week-numbering year, so 2024-12-30 belongs to 2025."""
    return F.extract(F.lit("YEAROFWEEK"), ts).cast("int")


def trip_date(ts: Column) -> Column:
    """Calendar date of a local trip time."""
    return F.to_date(ts)


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a ``TIMESTAMP_NTZ``, read as UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)
