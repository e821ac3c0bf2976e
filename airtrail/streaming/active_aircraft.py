"""Distinct aircraft of long periods from small stored day summaries.

One sketch per UTC day estimates how many aircraft reported; sketches of several days merge
into one for the whole period, in which an aircraft counts once. Each micro-batch merges its
reports into the sketches of their own days and writes those days anew; earlier messages are
never read again. A message that comes twice changes nothing, so none need to be remembered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.functions import epoch_day, has_time
from airtrail.operators.decode import decode_messages, stored_reports
from airtrail.operators.plausibility import implausible_reasons
from airtrail.session import new_work_dir
from airtrail.sources.tables import table_path
from airtrail.sources.topic import read_topic_stream
from airtrail.streaming.state import BatchStore

# 2^14 registers: at most 16 kB a day, with a standard error below 1 %.
SKETCH_BITS = 14
PERIODS = {"aircraft_7d": 7, "aircraft_30d": 30}


def day_summaries(reports: DataFrame) -> DataFrame:
    """One sketch of distinct aircraft per UTC day of decoded, stored reports."""
    usable = reports.where(has_time(F.col("timestamp")) & ~F.array_contains(implausible_reasons(), "time"))
    # The sketch leaves out empty text, so it takes a hash of the code.
    return usable.groupBy(epoch_day(F.col("timestamp")).alias("day")).agg(
        F.hll_sketch_agg(F.xxhash64("icao24"), SKETCH_BITS).alias("sketch"))


def summarize_batch(spark: SparkSession, store: BatchStore, batch_id: int, batch_df: DataFrame) -> None:
    prev = store.last_committed(before=batch_id)
    refs = prev[1]["days"] if prev else {}
    new = day_summaries(stored_reports(decode_messages(batch_df))).cache()
    try:
        days = [str(r[0]) for r in new.select("day").collect()]
        if not days:
            return
        held = store.read_parts("day_summaries", "day", refs, days)
        both = new if held is None else new.unionByName(held.select("day", "sketch"))
        store.write(batch_id, "day_summaries", both.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch")), partition_by=["day"])
        store.commit(batch_id, {"days": refs | {day: store.ref(batch_id) for day in days}})
    finally:
        new.unpersist()


def rolling_counts(summaries: DataFrame) -> DataFrame:
    """For every day with reports, the distinct aircraft of the periods that end with it."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(PERIODS.values()) - 1)))
    spread = summaries.select("day", "sketch", ahead.alias("ahead")).select(F.date_add("day", F.col("ahead")).alias("day"), "ahead", "sketch")
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < days, F.col("sketch")))).cast("double").alias(name)
              for name, days in PERIODS.items()]
    return spread.join(summaries.select("day"), "day", "left_semi").groupBy("day").agg(*counts)


def run_summary_stream(spark: SparkSession, source: str, work_dir: str | None = None, kafka_servers: str | None = None,
                       available_now: bool = True, interval: str = "180 seconds", max_files_per_trigger: int | None = None):
    """Keep the day summaries current; with available_now, return the rolling counts at the end."""
    wd = work_dir or new_work_dir(spark, "active_aircraft")
    store = BatchStore(spark, f"{wd}/state")
    stream = read_topic_stream(spark, source, kafka_servers=kafka_servers, max_files_per_trigger=max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: summarize_batch(df.sparkSession, store, bid, df))
              .option("checkpointLocation", f"{wd}/checkpoint"))
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
    if not available_now:
        return query
    query.awaitTermination()
    last = store.last_committed()
    if last is None:
        return spark.createDataFrame([], "day date, aircraft_7d double, aircraft_30d double")
    return rolling_counts(store.read_parts("day_summaries", "day", last[1]["days"]))


def rolling_active_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct aircraft of the last 7 and 30 days for every day, after the whole topic."""
    return run_summary_stream(spark, table_path(data_dir, "position_messages"))
