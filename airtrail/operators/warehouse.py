"""Set-based upserts of the aircraft dimension and the live status table.

The dimension is insert-only: an unseen transponder code gets the next surrogate id
in order of its first stored arrival and keeps the country of that report for good.
The live table holds, per aircraft, the whole row of its last-arrived stored report:
event time is never compared and NULL fields overwrite known values.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrail import schemas
from airtrail.functions import normalize_callsign
from airtrail.operators.decode import ARRIVAL_ORDER, arrival_key
from airtrail.operators.ranking import number_rows


def first_per_code(reports: DataFrame, fields: list[str], key: str = "icao24") -> DataFrame:
    """Per code, the listed fields of its first-arrived report.

    min_by over a struct plans a partial aggregation, so a code holding a large share
    of the rows is reduced on the map side before the shuffle.
    """
    cols = list(dict.fromkeys([*ARRIVAL_ORDER, *fields]))
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), arrival_key())
    return reports.groupBy(key).agg(first.alias("_r")).select(key, "_r.*")


def last_per_code(reports: DataFrame, fields: list[str], key: str = "icao24") -> DataFrame:
    """Per code, the listed fields of its last-arrived report, as one whole row."""
    cols = list(dict.fromkeys([*ARRIVAL_ORDER, *fields]))
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), arrival_key())
    return reports.groupBy(key).agg(last.alias("_r")).select(key, "_r.*")


REPORT_LIVE_FIELDS = ["callsign", "latitude", "longitude", "altitude", "velocity_kmh",
                      "true_track", "timestamp"]


def code_summary(stored: DataFrame) -> DataFrame:
    """One row per code from a single pass over its stored reports: the first arrival
    (`first`: arrival position and country), the last arrival (`last`: arrival position
    and the live fields) and the largest timestamp. Both picks aggregate partially on the
    map side, so the dimension merge and the live upsert share one scan and one shuffle."""
    order = arrival_key()
    first = F.min_by(F.struct(*[F.col(c) for c in (*ARRIVAL_ORDER, "origin_country")]), order)
    last = F.max_by(F.struct(*[F.col(c) for c in (*ARRIVAL_ORDER, *REPORT_LIVE_FIELDS)]), order)
    return stored.groupBy("icao24").agg(first.alias("first"), last.alias("last"),
                                        F.max("timestamp").alias("max_ts"))


def code_ids(dim: DataFrame) -> DataFrame:
    """transponder_hex -> aircraft_id; a code held by several ids resolves to the smallest."""
    return (dim.where(F.col("transponder_hex").isNotNull())
            .groupBy("transponder_hex").agg(F.min("aircraft_id").alias("aircraft_id")))


def unseen_codes(summary: DataFrame, dim: DataFrame) -> DataFrame:
    """Codes that equal no existing transponder_hex (exact, case-sensitive), with the
    arrival position and country of their first stored report."""
    firsts = summary.select("icao24", "first.*")
    known = dim.select(F.col("transponder_hex").alias("icao24")).where(F.col("icao24").isNotNull())
    return firsts.join(known, "icao24", "left_anti")


def new_codes(stored: DataFrame, dim: DataFrame) -> DataFrame:
    """Unseen codes with their first stored arrival, country and report count."""
    firsts = (stored.groupBy("icao24").agg(
        F.min_by(F.struct(*[F.col(c) for c in (*ARRIVAL_ORDER, "origin_country")]),
                 arrival_key()).alias("_r"),
        F.count(F.lit(1)).alias("n_reports"))
        .select("icao24", "_r.*", "n_reports"))
    known = dim.select(F.col("transponder_hex").alias("icao24")).where(F.col("icao24").isNotNull())
    return firsts.join(known, "icao24", "left_anti")


def max_id(dim: DataFrame) -> int:
    """Largest existing aircraft_id, 0 for an empty dimension (one scalar to the driver)."""
    value = dim.agg(F.max("aircraft_id")).first()[0]
    return int(value) if value is not None else 0


def assign_new_ids(new: DataFrame, first_id: int) -> DataFrame:
    """Consecutive ids from first_id in order of each code's first stored arrival."""
    return number_rows(new, list(ARRIVAL_ORDER), start=first_id, out_col="aircraft_id")


def merge_dimension(dim: DataFrame, summary: DataFrame,
                    batch_time: _dt.datetime | Column | None = None) -> DataFrame:
    """Existing rows unchanged plus one row per unseen code of the summary, stamped with
    batch_time (the current time when None)."""
    created = batch_time if isinstance(batch_time, Column) else (
        F.lit(batch_time).cast("timestamp_ntz") if batch_time is not None else F.localtimestamp())
    added = assign_new_ids(unseen_codes(summary, dim), max_id(dim) + 1)
    rows = added.select(
        F.col("aircraft_id").cast("bigint"),
        F.col("icao24").alias("transponder_hex"),
        "origin_country",
        created.cast("timestamp_ntz").alias("created_at"))
    return dim.select(*schemas.DIM_COLUMNS).unionByName(rows)


def live_row(prefix: str = "") -> list[Column]:
    """Live status columns from a stored report's fields."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return [
        normalize_callsign(c("callsign")).alias("callsign"),
        c("latitude").alias("current_lat"),
        c("longitude").alias("current_lon"),
        c("altitude").alias("altitude_meters"),
        c("velocity_kmh").alias("velocity_kmh"),
        c("true_track").alias("heading_deg"),
        c("timestamp").alias("last_contact_ts"),
    ]


def live_updates(summary: DataFrame, merged_dim: DataFrame, keep_order: bool = False) -> DataFrame:
    """One live row per aircraft id with stored reports, from its last-arrived report."""
    ids = code_ids(merged_dim).withColumnRenamed("transponder_hex", "icao24")
    joined = summary.select("icao24", "last.*").join(ids, "icao24")
    cols = [F.col("aircraft_id").alias("aircraft_ref_id"), *live_row()]
    if keep_order:
        cols.append(arrival_key().alias("_arrival"))
    return joined.select(*cols)


def upsert_live(live: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace whole rows of updated ids; rows of other ids (dangling ones too) stay."""
    kept = live.join(updates.select("aircraft_ref_id"), "aircraft_ref_id", "left_anti")
    return kept.select(*updates.columns).unionByName(updates)


def load_live(live: DataFrame, merged_dim: DataFrame, summary: DataFrame) -> DataFrame:
    """The merged live status table."""
    return upsert_live(live.select(*schemas.LIVE_COLUMNS), live_updates(summary, merged_dim))


def live_view(live: DataFrame, dim: DataFrame) -> DataFrame:
    """Live rows with their aircraft's code and country (NULL when the id is dangling)."""
    d = dim.select(F.col("aircraft_id").alias("aircraft_ref_id"), "transponder_hex", "origin_country")
    return live.join(d, "aircraft_ref_id", "left").select(
        "aircraft_ref_id", "transponder_hex", "origin_country", *schemas.LIVE_COLUMNS[1:])


def per_second(stored: DataFrame) -> DataFrame:
    """One row per (code, timestamp) with the first and the last arrival of that second.

    Both the per-code summary and the session points derive from it, so jobs that need
    both decode the topic once."""
    order = arrival_key()
    first = F.min_by(F.struct(*[F.col(c) for c in (*ARRIVAL_ORDER, "origin_country")]), order)
    last = F.max_by(F.struct(*[F.col(c) for c in (*ARRIVAL_ORDER, *REPORT_LIVE_FIELDS)]), order)
    return stored.groupBy("icao24", "timestamp").agg(first.alias("first"), last.alias("last"))


def summary_from_seconds(seconds: DataFrame) -> DataFrame:
    """The per-code summary (as code_summary) from per-second rows."""
    def key(s: str) -> Column:
        return F.struct(*[F.col(f"{s}.{c}") for c in ARRIVAL_ORDER])

    return seconds.groupBy("icao24").agg(F.min_by("first", key("first")).alias("first"),
                                         F.max_by("last", key("last")).alias("last"),
                                         F.max("timestamp").alias("max_ts"))
