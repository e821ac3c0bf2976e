"""Ingest jobs over landed API poll responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrail.functions import instant_day, velocity_to_kmh
from airtrail.operators.decode import too_long
from airtrail.operators.ingest import (
    count_states, distinct_polls, encode_messages, explode_states, parse_polls, published,
    state_reports,
)
from airtrail.operators.warehouse import code_summary, live_view, load_live, merge_dimension
from airtrail.session import new_work_dir
from airtrail.sources import read_dim_aircrafts, read_live_status, read_poll_responses
from airtrail.sources.tables import table_path, write_table
from airtrail.sources.topic import read_published, write_messages

REPORT_COLUMNS = ("icao24", "callsign", "origin_country", "timestamp", "longitude", "latitude",
                  "altitude", "velocity", "true_track")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_polls(distinct_polls(read_poll_responses(spark, data_dir)))


def publishable_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per usable state vector with a non-zero position, as the producer shapes it."""
    return published(explode_states(_parsed(spark, data_dir))).select("poll_id", "pos", *REPORT_COLUMNS)


def publish_reports(spark: SparkSession, data_dir: str, target: str | None = None,
                    kafka_servers: str | None = None) -> DataFrame:
    """Publish one JSON message per usable aircraft state, keyed by icao24, and return the
    published payloads decoded back. Without a broker the topic is a folder."""
    folder = target or new_work_dir(spark, "published")
    write_messages(encode_messages(publishable_reports(spark, data_dir)), folder,
                   order_by=("poll_id", "pos"), kafka_servers=kafka_servers)
    if kafka_servers:
        return publishable_reports(spark, data_dir)
    return read_published(spark, folder).select("poll_id", "pos", *REPORT_COLUMNS)


def explode_poll_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable state vector of every successful poll as typed columns, positions or not."""
    rows = state_reports(explode_states(_parsed(spark, data_dir), extra=("polled_at",)))
    return rows.select("poll_id", "pos", "polled_at", *REPORT_COLUMNS)


def reject_bad_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls and state vectors that yield no report, with the reason."""
    parsed = _parsed(spark, data_dir)
    polls = parsed.where(F.col("outcome") != "ok").select(
        "poll_id", F.lit(None).cast("int").alias("pos"), F.col("outcome").alias("reason"))
    vectors = explode_states(parsed).where(~F.col("valid")).select(
        "poll_id", "pos", F.lit("short_vector").alias("reason"))
    return polls.unionByName(vectors)


def poll_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll, states received and reports the producer would publish (0 for failures)."""
    return count_states(_parsed(spark, data_dir)).select(
        "poll_id", "polled_at", "status_code", "n_states", "n_published")


def poll_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily outcomes of the polls and volume of states and published reports."""
    counted = count_states(_parsed(spark, data_dir))
    status = F.col("status_code")
    return (counted.groupBy(instant_day(F.col("polled_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.count_if(F.col("outcome") == "ok").alias("n_ok"),
        F.count_if((F.col("outcome") == "no_states") & ~F.col("states_not_array")).alias("n_empty"),
        F.count_if((F.col("outcome") == "body") | F.col("states_not_array")).alias("n_bad_body"),
        F.count_if(status == 429).alias("n_rate_limited"),
        F.count_if(status.between(500, 599)).alias("n_server_error"),
        F.count_if(status.isNull()).alias("n_failed"),
        F.sum("n_states").alias("n_states"),
        F.sum("n_published").alias("n_published")))


def busiest_polls(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k polls that would publish the most reports, ties by smaller poll_id."""
    order = [F.col("n_published").desc(), F.col("poll_id").asc()]
    top = poll_counts(spark, data_dir).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "poll_id", "polled_at", "n_published")


def api_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive failed polls, with the poll that ended each one.

    Every failed poll belongs to the last good poll before it. That poll is looked up within
    the day and, before the day's first good one, among the days' last ones, so no task orders
    the whole table.
    """
    parsed = _parsed(spark, data_dir)
    good = (F.col("outcome") == "ok") | ((F.col("outcome") == "no_states") & ~F.col("states_not_array"))
    polls = parsed.select(F.struct("polled_at", "poll_id").alias("at"), good.alias("good"), "status_code",
                          instant_day(F.col("polled_at")).alias("day"))
    good_at = F.when(F.col("good"), F.col("at"))
    days = polls.groupBy("day").agg(F.min(good_at).alias("first"), F.max(good_at).alias("last"))
    by_day = Window.orderBy("day")
    days = days.select("day", F.max("last").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
                       F.min("first").over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("later"))
    in_day = Window.partitionBy("day").orderBy("at")
    placed = (polls.withColumn("_before", F.max(good_at).over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("_after", F.min(good_at).over(in_day.rowsBetween(1, Window.unboundedFollowing)))
              .where("NOT good").join(days, "day"))
    runs = placed.groupBy(F.coalesce("_before", "earlier").alias("_since")).agg(
        F.min("at").alias("a"), F.max("at").alias("z"), F.min(F.coalesce("_after", "later")).alias("next"),
        F.count(F.lit(1)).alias("n_polls"), F.count_if(F.col("status_code") == 429).alias("n_rate_limited"))
    return runs.select(F.col("a.poll_id").alias("first_poll_id"), F.col("a.polled_at").alias("first_failed_at"),
                       F.col("z.polled_at").alias("last_failed_at"), F.col("next.polled_at").alias("recovered_at"),
                       "n_polls", "n_rate_limited")


def polls_to_live_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load landed API responses into the warehouse without a topic; returns the merged live view.

    Reports arrive in order of poll and position in its response. Those with a code are merged into
    the dimension, then into the live status, by the rules of the topic's loads; those over a length
    limit go to the table `quarantine`. New aircraft are stamped with the newest poll's time.
    """
    out = out_dir or new_work_dir(spark, "polls")
    fault = F.coalesce(too_long(F.col("icao24"), F.col("origin_country"), F.col("callsign")), F.lit(False))
    write_table(publishable_reports(spark, data_dir).where("icao24 IS NOT NULL").withColumn("too_long", fault),
                f"{out}/reports")
    reports = spark.read.parquet(f"{out}/reports")
    write_table(reports.where("too_long").drop("too_long"), f"{out}/quarantine")
    arrived = (reports.where("NOT too_long").withColumn("velocity_kmh", velocity_to_kmh(F.col("velocity")))
               .withColumn("arrival", F.col("poll_id")).withColumn("partition", F.lit(0)).withColumn("offset", F.col("pos")))
    write_table(code_summary(arrived), f"{out}/summary")
    summary = spark.read.parquet(f"{out}/summary")
    newest = read_poll_responses(spark, data_dir).agg(F.max("polled_at").cast("timestamp_ntz")).first()[0]
    write_table(merge_dimension(read_dim_aircrafts(spark, data_dir), summary, newest), table_path(out, "dim_aircrafts"))
    dim = spark.read.parquet(table_path(out, "dim_aircrafts"))
    write_table(load_live(read_live_status(spark, data_dir), dim, summary), table_path(out, "live_status"))
    return live_view(spark.read.parquet(table_path(out, "live_status")), dim)
