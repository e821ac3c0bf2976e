"""Column expressions used across the jobs; all run inside the JVM."""

from airtrail.functions.text import normalize_callsign, sql_length, strip_unicode_space
from airtrail.functions.jsonfields import variant_double, variant_integer, variant_text
from airtrail.functions.timeutil import (
    epoch_day, epoch_hour, epoch_hour_of_day, epoch_to_timestamp, has_time, instant_day,
    instant_hour, instant_seconds,
)
from airtrail.functions.units import velocity_to_kmh

__all__ = [
    
    "normalize_callsign", "sql_length", "strip_unicode_space",
    "variant_double", "variant_integer", "variant_text",
    "epoch_day", "epoch_hour", "epoch_hour_of_day", "epoch_to_timestamp", "has_time",
    "instant_day", "instant_hour", "instant_seconds", "velocity_to_kmh",
]
