"""Traffic statistics, data-quality reports and small investigations over the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrail.functions import (
    epoch_day, epoch_hour, epoch_hour_of_day, has_time, instant_day, instant_hour,
    instant_seconds, normalize_callsign,
)
from airtrail.operators.decode import (
    MESSAGE_ID, arrival_key, decode_messages, decode_stored, drop_copies, fault_reason, in_box,
)
from airtrail.operators.plausibility import MAX_TIME_OFFSET_S, implausible_reasons, placed_in_time_and_space
from airtrail.operators.stats import finite, lower_median
from airtrail.plans.common import decoded, distinct_decoded, stored
from airtrail.plans.warehouse import new_aircraft
from airtrail.session import new_work_dir, shared_dir
from airtrail.sources import read_position_messages
from airtrail.sources.tables import write_table

# Relative standard deviation of the distinct-count sketch; estimates stay well within 5 %.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def _timed_reports(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Stored reports with a timestamp, one per distinct message."""
    return stored(spark, data_dir, ["timestamp", *columns]).where(has_time(F.col("timestamp")))


def hourly_active_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct aircraft and reports per UTC hour of event time."""
    r = _timed_reports(spark, data_dir, ["icao24"])
    return (r.groupBy(epoch_hour(F.col("timestamp")).alias("hour"))
            .agg(F.countDistinct("icao24").alias("n_aircraft"), F.count(F.lit(1)).alias("n_reports")))


def daily_reports_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and aircraft per UTC day and origin country as sent (NULL is a group)."""
    r = _timed_reports(spark, data_dir, ["icao24", "origin_country"])
    return (r.groupBy(epoch_day(F.col("timestamp")).alias("day"), "origin_country")
            .agg(F.count(F.lit(1)).alias("n_reports"), F.countDistinct("icao24").alias("n_aircraft")))


def reports_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports, aircraft and contributing days per UTC hour of day."""
    r = _timed_reports(spark, data_dir, ["icao24"])
    return (r.groupBy(epoch_hour_of_day(F.col("timestamp")).alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("n_reports"), F.countDistinct("icao24").alias("n_aircraft"),
                 F.countDistinct(epoch_day(F.col("timestamp"))).alias("n_days")))


def altitude_velocity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly altitude and speed profile; NULL and NaN values are left out of each figure."""
    r = _timed_reports(spark, data_dir, ["altitude", "velocity_kmh"])
    alt = F.when(finite(F.col("altitude")), F.col("altitude"))
    vel = F.when(finite(F.col("velocity_kmh")), F.col("velocity_kmh"))
    return (r.groupBy(epoch_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_reports"), F.count(alt).alias("n_altitude"),
                 F.avg(alt).alias("avg_altitude"), F.max(alt).alias("max_altitude"),
                 F.avg(vel).alias("avg_velocity_kmh")))


def _lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _timed_reports(spark, data_dir, ["arrival"])
    return r.select("arrival", (instant_seconds(F.col("arrival")) - F.col("timestamp")).alias("lateness_s"))


def report_lateness_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lateness figures per UTC hour of arrival at the broker."""
    late = _lateness(spark, data_dir).select(instant_hour(F.col("arrival")).alias("hour"), "lateness_s")
    figures = late.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_reports"), F.max("lateness_s").alias("max_s"),
        F.count_if(F.col("lateness_s") > 600).alias("n_over_600"))
    median = lower_median(late, "hour", "lateness_s", "p50_s")
    return figures.join(median, "hour").select("hour", "n_reports", "p50_s", "max_s", "n_over_600")


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily lateness quantiles (sketch), exact report counts."""
    late = _lateness(spark, data_dir).select(instant_day(F.col("arrival")).alias("day"), "lateness_s")
    q = F.percentile_approx("lateness_s", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (late.groupBy("day").agg(F.count(F.lit(1)).alias("n_reports"), q.alias("_q"))
            .select("day", "n_reports", F.col("_q")[0].cast("bigint").alias("p50_s"),
                    F.col("_q")[1].cast("bigint").alias("p90_s"),
                    F.col("_q")[2].cast("bigint").alias("p99_s")))


def approx_altitude_quantiles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate hourly altitude quantiles (sketch) over finite altitudes."""
    r = _timed_reports(spark, data_dir, ["altitude"]).where(finite(F.col("altitude")))
    q = F.percentile_approx("altitude", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (r.groupBy(epoch_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_reports"), q.alias("_q"))
            .select("hour", "n_reports", F.col("_q")[0].alias("p10_altitude"),
                    F.col("_q")[1].alias("p50_altitude"), F.col("_q")[2].alias("p90_altitude")))


def approx_distinct_aircraft_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct aircraft per UTC day (HyperLogLog++), exact report counts."""
    r = _timed_reports(spark, data_dir, ["icao24"])
    return (r.groupBy(epoch_day(F.col("timestamp")).alias("day"))
            .agg(F.approx_count_distinct("icao24", DISTINCT_RSD).cast("double").alias("n_aircraft"),
                 F.count(F.lit(1)).alias("n_reports")))


def ingest_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quality of the landed topic by UTC day of broker time: copies, faults by
    first reason, zero positions, stored and late reports."""
    d = decode_messages(read_position_messages(spark, data_dir))
    d = d.withColumn("reason", fault_reason(d))
    is_stored = F.col("reason").isNull()
    late = is_stored & F.coalesce(F.col("timestamp") < (F.unix_micros("arrival") - 600_000_000) / 1_000_000, F.lit(False))
    zero = F.col("accepted") & ((F.col("latitude") == 0) | (F.col("longitude") == 0))
    flags = d.select(*MESSAGE_ID, instant_day(F.col("arrival")).alias("day"), "reason",
                     F.coalesce(zero, F.lit(False)).alias("_zero"), late.alias("_late"))
    # One shuffle of narrow flags both removes copies and counts them.
    messages = flags.groupBy(*MESSAGE_ID).agg(
        F.first("day").alias("day"), F.first("reason").alias("reason"),
        F.first("_zero").alias("_zero"), F.first("_late").alias("_late"),
        F.count(F.lit(1)).alias("_copies"))
    return (messages.groupBy("day").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("reason") == "unparsable").alias("n_unparsable"),
        F.count_if(F.col("reason") == "no_position").alias("n_no_position"),
        F.count_if(F.col("reason") == "no_icao24").alias("n_no_icao24"),
        F.count_if(F.col("reason") == "too_long").alias("n_too_long"),
        F.count_if(F.col("_zero")).alias("n_zero_position"),
        F.count_if(F.col("reason").isNull()).alias("n_stored"),
        F.count_if(F.col("_late")).alias("n_late")))


def batch_counts(spark: SparkSession, data_dir: str, interval_s: int = 180) -> DataFrame:
    """Reports received (accepted) and stored per micro-batch of broker time."""
    d = decode_messages(read_position_messages(spark, data_dir))
    start = F.timestamp_seconds(F.floor(instant_seconds(F.col("arrival")) / interval_s) * interval_s)
    flags = d.select(*MESSAGE_ID, start.alias("batch_start"), "accepted",
                     fault_reason(d).isNull().alias("_stored"))
    m = drop_copies(flags)
    return (m.groupBy("batch_start")
            .agg(F.count_if(F.col("accepted")).alias("received"),
                 F.count_if(F.col("_stored")).alias("stored"))
            .where(F.col("received") > 0))


def callsign_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that flew under two or more callsigns, with the last one used."""
    r = stored(spark, data_dir, distinct=False).select(
        "icao24", "arrival", "partition", "offset",
        normalize_callsign(F.col("callsign")).alias("cs"))
    r = r.where(F.col("cs").isNotNull() & (F.col("cs") != ""))
    per_code = r.groupBy("icao24").agg(
        F.array_sort(F.collect_set("cs")).alias("callsigns"),
        F.max_by("cs", arrival_key()).alias("last_callsign"))
    return (per_code.where(F.size("callsigns") >= 2)
            .select("icao24", F.size("callsigns").cast("bigint").alias("n_callsigns"),
                    "callsigns", "last_callsign"))


def country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes reported with two or more origin countries, with the first-seen one."""
    r = stored(spark, data_dir, distinct=False)
    per_code = r.groupBy("icao24").agg(
        F.array_sort(F.collect_set("origin_country")).alias("countries"),
        F.min_by("origin_country", arrival_key()).alias("first_country"))
    return (per_code.where(F.size("countries") >= 2)
            .select("icao24", F.size("countries").cast("bigint").alias("n_countries"),
                    "countries", "first_country"))


def top_aircraft_by_reports(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k codes with the most stored reports, ties by code; share of all stored reports."""
    shared_dir(spark)
    # One row per code, checkpointed so the total and the top k read it without a rescan.
    counts = (stored(spark, data_dir, ["icao24"]).groupBy("icao24")
              .agg(F.count(F.lit(1)).alias("n_reports")).checkpoint(eager=True))
    total = counts.agg(F.sum("n_reports")).first()[0] or 0
    order = [F.col("n_reports").desc(), F.col("icao24").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "icao24",
                      "n_reports", (F.col("n_reports") / F.lit(float(total) if total else None)).alias("share"))


def aircraft_first_seen_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """New transponders per UTC day of their first stored arrival, with the ids given."""
    new = new_aircraft(spark, data_dir)
    return (new.groupBy(instant_day(F.col("first_arrival")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_new"), F.min("aircraft_id").alias("min_id"),
                 F.max("aircraft_id").alias("max_id")))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads sent in two or more distinct messages, with the first of them.

    Candidates are found by a 64-bit hash of the payload, so the first shuffle carries
    only (hash, partition, offset); only the candidates' payloads are then grouped exactly.
    """
    raw = read_position_messages(spark, data_dir).where(F.col("value").isNotNull())
    hashed = raw.select(F.xxhash64("value").alias("_h"), *MESSAGE_ID)
    candidates = (drop_copies(hashed, ["_h", *MESSAGE_ID]).groupBy("_h")
                  .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h"))
    m = drop_copies(raw.select(F.xxhash64("value").alias("_h"), "partition", "offset",
                               F.col("timestamp").alias("arrival"), "value")
                    .join(candidates, "_h", "left_semi").drop("_h"))
    per_value = m.groupBy("value").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min_by(F.struct("partition", "offset"), arrival_key()).alias("_first"))
    return (per_value.where(F.col("n_messages") >= 2)
            .select(F.col("value").cast("string").alias("value"), "n_messages",
                    F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset")))


def reports_in_box(spark: SparkSession, data_dir: str, lat_min: float = 45.8, lat_max: float = 47.8,
                   lon_min: float = 5.9, lon_max: float = 10.5) -> DataFrame:
    """Decoded reports inside an inclusive latitude and longitude box."""
    d = decoded(spark, data_dir, distinct=False)
    inside = d.where(in_box(F.col("latitude"), F.col("longitude"), lat_min, lat_max, lon_min, lon_max))
    return distinct_decoded(inside, ["icao24", "timestamp", "latitude", "longitude"])




def implausible_reports(spark: SparkSession, data_dir: str, max_off: int = MAX_TIME_OFFSET_S,
                        out_path: str | None = None) -> DataFrame:
    """Quarantine of accepted reports with impossible values, one row per report and reason."""
    decoded = decode_messages(read_position_messages(spark, data_dir)).where("accepted")
    rows = decoded.select("partition", "offset", F.explode(implausible_reasons(max_off)).alias("reason"), "icao24", "timestamp").distinct()
    path = out_path or new_work_dir(spark, "implausible_reports")
    write_table(rows, path)
    return spark.read.parquet(path)


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and distinct aircraft per day and cell of a tenth of a degree."""
    reports = decode_stored(read_position_messages(spark, data_dir)).where(
        has_time(F.col("timestamp")) & placed_in_time_and_space())
    cells = reports.select(*MESSAGE_ID, "icao24", epoch_day(F.col("timestamp")).alias("day"),
                           F.floor(F.col("latitude") * 10).alias("lat_cell"), F.floor(F.col("longitude") * 10).alias("lon_cell")).distinct()
    # Counting per aircraft first keeps a busy cell's distinct count small.
    per_aircraft = cells.groupBy("day", "lat_cell", "lon_cell", "icao24").agg(F.count(F.lit(1)).alias("n"))
    return per_aircraft.groupBy("day", "lat_cell", "lon_cell").agg(F.sum("n").alias("n_reports"), F.count(F.lit(1)).alias("n_aircraft"))
