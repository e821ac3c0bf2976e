"""Unit conversions."""

from pyspark.sql import Column


def velocity_to_kmh(velocity_ms: Column) -> Column:
    """m/s to km/h, unrounded; NULL stays NULL."""
    return velocity_ms * 3.6
