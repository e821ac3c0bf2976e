"""Live traffic counter: distinct aircraft and reports per ten-minute event-time window.

Each micro-batch adds its (window, aircraft, reports) counts as a delta partitioned by
day; the windows a batch touched are re-counted from all deltas and emitted as
revisions, so late reports revise their windows. Messages already processed are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.functions import epoch_day, has_time
from airtrail.operators.decode import decode_messages, stored_reports
from airtrail.session import new_work_dir
from airtrail.sources.topic import read_topic_stream
from airtrail.sources.tables import table_path
from airtrail.streaming.state import BatchStore, advance, new_messages

WINDOW_S = 600


def _deltas(store: BatchStore, before: int | None = None) -> DataFrame | None:
    return store.committed_rows("deltas", before=before)


def window_counts(deltas: DataFrame) -> DataFrame:
    return (deltas.groupBy("window_start").agg(F.countDistinct("icao24").alias("n_aircraft"),
                                               F.sum("n").cast("bigint").alias("n_reports")))


def count_batch(spark: SparkSession, store: BatchStore, batch_id: int, batch_df: DataFrame,
                window_s: int = WINDOW_S) -> None:
    prev = store.last_committed(before=batch_id)
    high_water = prev[1]["high_water"] if prev else {}
    fresh = decode_messages(new_messages(store, batch_id, batch_df, high_water)).cache()
    try:
        if fresh.isEmpty():
            return
        reports = stored_reports(fresh).where(has_time(F.col("timestamp")))
        start = F.floor(F.col("timestamp") / window_s) * window_s
        delta = (reports.groupBy(F.timestamp_seconds(start).alias("window_start"), "icao24")
                 .agg(F.count(F.lit(1)).alias("n"))
                 .withColumn("day", epoch_day(F.unix_seconds("window_start"))))
        path = store.write(batch_id, "deltas", delta, partition_by=["day"])
        mine = spark.read.parquet(path)
        touched = mine.select("window_start").distinct()
        # The days a batch touches are few; listing them lets the re-count read only those
        # day partitions of the earlier deltas.
        days = [r["day"] for r in mine.select("day").distinct().collect()]
        earlier = _deltas(store, before=batch_id)
        current = mine.select("window_start", "icao24", "n")
        if earlier is not None:
            current = current.unionByName(earlier.where(F.col("day").isin(days))
                                          .select("window_start", "icao24", "n"))
        revised = window_counts(current.join(touched, "window_start", "left_semi"))
        store.write(batch_id, "revisions", revised)
        store.commit(batch_id, {"high_water": advance(store, batch_id, high_water, fresh)})
    finally:
        fresh.unpersist()


def run_window_stream(spark: SparkSession, source: str, work_dir: str | None = None,
                      kafka_servers: str | None = None,
                      available_now: bool = True, interval: str = "180 seconds",
                      max_files_per_trigger: int | None = None):
    wd = work_dir or new_work_dir(spark, "window_counter")
    store = BatchStore(spark, f"{wd}/state")
    stream = read_topic_stream(spark, source, kafka_servers=kafka_servers,
                               max_files_per_trigger=max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: count_batch(df.sparkSession, store, bid, df))
              .option("checkpointLocation", f"{wd}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if not available_now:
        return query
    query.awaitTermination()
    last = store.last_committed()
    if last is None:
        return spark.createDataFrame([], "window_start timestamp, n_aircraft bigint, n_reports bigint")
    return window_counts(_deltas(store))


def stream_active_aircraft_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct aircraft and reports per ten-minute window after the whole topic."""
    return run_window_stream(spark, table_path(data_dir, "position_messages"))
