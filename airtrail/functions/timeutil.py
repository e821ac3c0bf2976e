"""Time bucketing that never depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Epoch seconds of the years 1 to 9999, which dates and timestamps can hold.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def has_time(epoch_s: Column) -> Column:
    """epoch_s is present and lies in the years 1 to 9999; a time in a wrong unit does not."""
    return F.coalesce(epoch_s.between(FIRST_SECOND, LAST_SECOND), F.lit(False))


def epoch_to_timestamp(epoch_s: Column) -> Column:
    """Epoch seconds to a TIMESTAMP instant; NULL outside the years 1 to 9999, as below."""
    return F.timestamp_seconds(F.when(has_time(epoch_s), epoch_s))


def epoch_hour(epoch_s: Column) -> Column:
    """Start of the UTC hour holding epoch_s, as a TIMESTAMP."""
    return epoch_to_timestamp(F.floor(epoch_s / 3600) * 3600)


def epoch_day(epoch_s: Column) -> Column:
    """UTC calendar date of epoch_s."""
    return F.date_from_unix_date(F.floor(F.when(has_time(epoch_s), epoch_s) / 86400).cast("int"))


def epoch_hour_of_day(epoch_s: Column) -> Column:
    """UTC hour of day (0 to 23) of epoch_s."""
    return F.pmod(F.floor(epoch_s / 3600), F.lit(24)).cast("int")


def instant_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a TIMESTAMP, rounded down."""
    return F.floor(F.unix_micros(ts) / 1_000_000).cast("bigint")


def instant_hour(ts: Column) -> Column:
    """Start of the UTC hour holding a TIMESTAMP."""
    return epoch_hour(instant_seconds(ts))


def instant_day(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP."""
    return epoch_day(instant_seconds(ts))
