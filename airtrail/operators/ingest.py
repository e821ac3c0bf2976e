"""From landed API responses to position messages, as the producer shapes them.

A response body is parsed once into a VARIANT. A state vector is a positional array;
slots 0, 1, 2, 3, 5, 6, 7, 9 and 10 become the report's fields, with JSON kinds
enforced. A vector shorter than 11 slots, or not an array, is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrail.functions import normalize_callsign, variant_double, variant_integer, variant_text
from airtrail.operators.decode import drop_copies, single_value

# Positions of the report's fields in an API state vector.
SLOT_OF = {"icao24": 0, "callsign": 1, "origin_country": 2, "timestamp": 3,
           "longitude": 5, "latitude": 6, "altitude": 7, "velocity": 9, "true_track": 10}
MIN_SLOTS = 11

PUBLISHED_FIELDS = ("icao24", "callsign", "origin_country", "timestamp", "longitude",
                    "latitude", "altitude", "velocity", "true_track")


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per poll_id; rows with equal poll_id are copies of one landing."""
    return drop_copies(polls, ["poll_id"])


def parse_polls(polls: DataFrame) -> DataFrame:
    """Add the poll's outcome and its states array (array<variant>).

    outcome: 'status' (no HTTP 200), 'body' (200 but NULL, invalid JSON or not an object),
    'no_states' (object without a non-empty states array), or 'ok'. states_not_array marks
    'no_states' polls whose states are present but no array.
    """
    v = single_value(F.col("body"))
    parsed = polls.withColumn("_v", v)
    is_object = F.try_variant_get(F.col("_v"), "$", "map<string,variant>").isNotNull()
    states = F.try_variant_get(F.col("_v"), "$.states", "array<variant>")
    ok_status = F.coalesce(F.col("status_code") == 200, F.lit(False))
    outcome = (F.when(~ok_status, F.lit("status"))
               .when(F.col("_v").isNull() | ~is_object, F.lit("body"))
               .when(F.coalesce(F.size(states), F.lit(0)) <= 0, F.lit("no_states"))
               .otherwise(F.lit("ok")))
    raw_states = F.try_variant_get(F.col("_v"), "$.states", "variant")
    wrong_kind = (outcome == "no_states") & states.isNull() & raw_states.isNotNull() & ~F.is_variant_null(raw_states)
    return (parsed.withColumn("states", F.when(ok_status & is_object, states))
            .withColumn("states_not_array", F.coalesce(wrong_kind, F.lit(False)))
            .withColumn("outcome", outcome).drop("_v"))


def vector_slots(vec: Column) -> Column:
    """A state vector (variant) -> struct(valid, nine typed fields)."""
    arr = F.try_variant_get(vec, "$", "array<variant>")
    valid = F.coalesce(F.size(arr) >= MIN_SLOTS, F.lit(False))
    fields = []
    for name, slot in SLOT_OF.items():
        item = F.get(arr, slot)
        if name in ("icao24", "callsign", "origin_country"):
            typed = variant_text(item)
        elif name == "timestamp":
            typed = variant_integer(item)
        else:
            typed = variant_double(item)
        fields.append(typed.alias(name))
    return F.struct(valid.alias("valid"), *fields)


def has_position(lon: Column, lat: Column) -> Column:
    """The producer's test: both coordinates present and not exactly 0 (NaN passes)."""
    return lon.isNotNull() & lat.isNotNull() & (lon != 0) & (lat != 0)


def explode_states(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of states of the 'ok' polls, with its index and typed slots."""
    ok = parsed.where(F.col("outcome") == "ok")
    exploded = ok.select("poll_id", *extra, F.posexplode("states").alias("pos", "vec"))
    return exploded.select("poll_id", *extra, F.col("pos").cast("int").alias("pos"),
                           vector_slots(F.col("vec")).alias("s")).select(
        "poll_id", *extra, "pos", "s.*")


def state_reports(exploded: DataFrame) -> DataFrame:
    """Usable vectors with the callsign as the producer normalizes it."""
    return (exploded.where(F.col("valid"))
            .withColumn("callsign", normalize_callsign(F.col("callsign"))).drop("valid"))


def published(exploded: DataFrame) -> DataFrame:
    """Reports the producer publishes: usable vectors with a non-zero position."""
    return state_reports(exploded).where(has_position(F.col("longitude"), F.col("latitude")))


def count_states(parsed: DataFrame) -> DataFrame:
    """Per poll, the states received and the reports published, computed inside each row."""
    n_states = F.when(F.col("states").isNotNull(), F.size("states")).otherwise(F.lit(0))

    def publishes(vec: Column) -> Column:
        s = vector_slots(vec)
        return s["valid"] & has_position(s["longitude"], s["latitude"])

    n_published = F.when(F.col("states").isNotNull(),
                         F.size(F.filter("states", publishes))).otherwise(F.lit(0))
    return parsed.withColumn("n_states", n_states.cast("bigint")) \
        .withColumn("n_published", n_published.cast("bigint"))


def encode_messages(reports: DataFrame) -> DataFrame:
    """Topic rows: key = icao24 bytes, value = UTF-8 JSON of the nine fields with nulls kept,
    and headers carrying the poll id and the vector's index."""
    payload = F.to_json(F.struct(*[F.col(c) for c in PUBLISHED_FIELDS]), {"ignoreNullFields": "false"})
    headers = F.array(
        F.struct(F.lit("poll_id").alias("key"), F.col("poll_id").cast("string").cast("binary").alias("value")),
        F.struct(F.lit("pos").alias("key"), F.col("pos").cast("string").cast("binary").alias("value")))
    return reports.select(F.col("icao24").cast("binary").alias("key"),
                          payload.cast("binary").alias("value"), headers.alias("headers"),
                          "poll_id", "pos")
