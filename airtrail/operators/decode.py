"""Decoding of landed topic messages into typed position reports.

A message is identified by (partition, offset); rows with equal identity are
copies of one landing. Arrival order sorts by broker time, then partition, then
offset, and is the only order the warehouse compares (event time never is).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrail import schemas
from airtrail.functions import (
    normalize_callsign, sql_length, variant_double, variant_integer, variant_text,
    velocity_to_kmh,
)

ARRIVAL_ORDER = ("arrival", "partition", "offset")
MESSAGE_ID = ("partition", "offset")
JSON_SPACE = " \t\r\n"

# Fast path: the payload parsed with its declared types; the extra field receives the
# text of a payload that did not fit them.
_CORRUPT = "_corrupt_record"
_JSON_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}
_TYPED_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.REPORT.fields) \
    + f", {_CORRUPT} string"
# Strict path: each field parsed as VARIANT so that its JSON kind can be checked.
_PAYLOAD_SCHEMA = ", ".join(f"{name} variant" for name in schemas.REPORT_FIELDS) + f", {_CORRUPT} string"

DECODED_COLUMNS = ("partition", "offset", "arrival", "icao24", "callsign", "origin_country",
                   "longitude", "latitude", "altitude", "velocity", "true_track", "timestamp",
                   "velocity_kmh", "accepted")

REASONS = ("unparsable", "no_position", "no_icao24", "too_long")


def arrival_key() -> Column:
    """Sortable arrival position of a message."""
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def drop_copies(df: DataFrame, keys: list[str] | tuple[str, ...] = MESSAGE_ID) -> DataFrame:
    """One row per key. Rows with equal keys are copies of one landing and equal in every
    column, so removing whole-row duplicates keeps exactly one row per key. That is a hash
    aggregation keyed by the row, combined on the map side before the shuffle (a grouped
    `first` over text columns would need a sort-based aggregation instead)."""
    return df.distinct()


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset)."""
    return drop_copies(messages, MESSAGE_ID)


def single_value(text: Column) -> Column:
    """The text's one JSON object or other value ending in a brace, as VARIANT; NULL for invalid
    JSON and for anything before or after it."""
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.when((F.size(elements) == 1) & F.rtrim(text, F.lit(JSON_SPACE)).endswith("}"), F.get(elements, F.lit(0)))


def is_single_object(text: Column) -> Column:
    return single_value(text).isNotNull()


def raw_payload(text: Column) -> Column:
    """UTF-8 JSON text -> struct of nine VARIANT fields and the corrupt-record text."""
    return F.from_json(text, _PAYLOAD_SCHEMA, _JSON_OPTIONS)


def typed_payload(raw: Column) -> Column:
    """The raw parse -> struct of the nine typed fields plus `parsable`.

    Names match exactly and case-sensitively; unknown keys are ignored; a field of the
    wrong JSON kind is NULL; NaN is kept. A NULL, empty, malformed or non-object
    payload is not parsable and gives nine NULLs.
    """
    fields = []
    for name in schemas.REPORT_FIELDS:
        v = raw.getField(name)
        if name in schemas.REPORT_TEXT_FIELDS:
            typed = variant_text(v)
        elif name in schemas.REPORT_INTEGER_FIELDS:
            typed = variant_integer(v)
        else:
            typed = variant_double(v)
        fields.append(typed.alias(name))
    parsable = raw.isNotNull() & raw.getField(_CORRUPT).isNull()
    return F.struct(*fields, parsable.alias("parsable"))


def _needs_strict(t: Column, text: Column) -> Column:
    """Rows where typed parsing may disagree with JSON kinds: a payload that did not fit
    the types, a NaN or infinite number (sent bare or as text), a text field holding
    true, false, an object or an array, or a brace before the end, after which the parser
    would ignore the rest."""
    terms = [t.isNull(), t.getField(_CORRUPT).isNotNull(), F.locate("}", text) != F.length(F.rtrim(text, F.lit(JSON_SPACE)))]
    for name in schemas.REPORT_DOUBLE_FIELDS:
        v = t.getField(name)
        terms.append(F.isnan(v) | (F.abs(v) == float("inf")))
    for name in schemas.REPORT_TEXT_FIELDS:
        v = t.getField(name)
        terms.append(v.isin("true", "false") | v.startswith("{") | v.startswith("["))
    out = F.lit(False)
    for term in terms:
        out = out | F.coalesce(term, F.lit(False))
    return out


def _ends_once(text: Column) -> Column:
    """Nothing follows the first JSON value: either the text has no brace before its end, or
    read as the only element of an array it is one element and ends in a brace. Bare NaN and
    infinities, which only the payload parser takes, are written as null for this test."""
    plain = F.regexp_replace(text, r":\s*[+-]?(NaN|INF|Infinity)\s*(?=[,}])", ":null")
    return (F.locate("}", text) == F.length(F.rtrim(text, F.lit(JSON_SPACE)))) | is_single_object(plain)


def parse_payloads(df: DataFrame, text: Column, keep: tuple[str, ...]) -> DataFrame:
    """Parse each row's payload into the nine typed fields plus `parsable`.

    Every row is parsed once with the declared types; only rows where that may differ
    from JSON kinds (see _needs_strict) are parsed again as VARIANT and typed strictly.
    Each parse is its own projection and the fields are expanded by a generator, so
    neither the collapsing of projections nor pushed-down filters repeat a parse.
    """
    step = df.select(*keep, text.alias("_text"),
                     F.from_json(text, _TYPED_SCHEMA, _JSON_OPTIONS).alias("_t"))
    slow = _needs_strict(F.col("_t"), F.col("_text"))
    step = step.select(*keep, "_t", slow.alias("_slow"),
                       F.when(slow & F.coalesce(_ends_once(F.col("_text")), F.lit(False)),
                              raw_payload(F.col("_text"))).alias("_raw"))
    strict = typed_payload(F.col("_raw"))
    fields = [F.when(F.col("_slow"), strict.getField(n)).otherwise(F.col("_t").getField(n)).alias(n)
              for n in schemas.REPORT_FIELDS]
    parsable = F.when(F.col("_slow"), F.coalesce(strict.getField("parsable"), F.lit(False))).otherwise(F.lit(True))
    return step.select(*keep, F.inline(F.array(F.struct(*fields, parsable.alias("parsable")))))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Broker rows -> decoded reports with arrival, velocity_kmh, accepted and parsable.

    `keep` names extra columns to carry along.
    """
    base = messages.withColumn("arrival", F.col("timestamp"))
    parsed = parse_payloads(base, F.col("value").cast("string"),
                            ("partition", "offset", "arrival", *keep))
    return parsed.select(*keep,
        *[F.col(c) for c in ("partition", "offset", "arrival", "icao24", "callsign",
                             "origin_country", "longitude", "latitude", "altitude",
                             "velocity", "true_track", "timestamp")],
        velocity_to_kmh(F.col("velocity")).alias("velocity_kmh"),
        (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("accepted"),
        F.col("parsable"),
    )


def too_long(icao24: Column, origin_country: Column, callsign: Column) -> Column:
    """A report that breaks a declared column length of the warehouse."""
    return ((F.char_length(icao24) > schemas.MAX_TRANSPONDER_HEX)
            | (sql_length(origin_country) > schemas.MAX_ORIGIN_COUNTRY)
            | (F.char_length(normalize_callsign(callsign)) > schemas.MAX_CALLSIGN))


def fault_reason(decoded: DataFrame) -> Column:
    """First reason a decoded report is not stored, or NULL for a stored report."""
    c = F.col
    return (F.when(~c("parsable"), F.lit("unparsable"))
            .when(~c("accepted"), F.lit("no_position"))
            .when(c("icao24").isNull(), F.lit("no_icao24"))
            .when(F.coalesce(too_long(c("icao24"), c("origin_country"), c("callsign")), F.lit(False)),
                  F.lit("too_long")))


def with_fault(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("reason", fault_reason(decoded))


def stored_reports(decoded: DataFrame) -> DataFrame:
    """Reports the warehouse stores: accepted, with a code and within the length limits."""
    return decoded.where(F.col("accepted") & F.col("icao24").isNotNull()
                         & ~F.coalesce(too_long(F.col("icao24"), F.col("origin_country"),
                                                F.col("callsign")), F.lit(False)))


def decode_stored(messages: DataFrame) -> DataFrame:
    """Stored reports of landed messages (copies not yet removed)."""
    return stored_reports(decode_messages(messages))


def in_box(lat: Column, lon: Column, lat_min: float, lat_max: float,
           lon_min: float, lon_max: float) -> Column:
    """Inclusive box test; NULL and NaN coordinates are outside."""
    return (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
            & lat.between(lat_min, lat_max) & lon.between(lon_min, lon_max))
