"""Continuous publishing of position messages from poll responses landing as files.

Each micro-batch publishes the usable states of polls not published before (a poll
landed twice is published once) into a topic folder of its own, or to Kafka. Readers of the
folder see committed batches only, so no poll is lost or published twice there. Kafka gets each
message at least once: a batch that fails between sending and its commit is sent again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail import schemas
from airtrail.operators.ingest import (
    distinct_polls, encode_messages, explode_states, parse_polls, published,
)
from airtrail.plans.ingest import REPORT_COLUMNS
from airtrail.session import new_work_dir
from airtrail.sources.topic import decode_published, read_landed_stream, write_messages
from airtrail.sources.tables import table_path
from airtrail.streaming.state import BatchStore


def publish_batch(spark: SparkSession, store: BatchStore, batch_id: int, batch_df: DataFrame,
                  kafka_servers: str | None = None) -> None:
    polls = distinct_polls(batch_df)
    done = store.committed_rows("polls", before=batch_id)
    if done is not None:
        polls = polls.join(done.select("poll_id"), "poll_id", "left_anti")
    polls = polls.cache()
    try:
        if polls.isEmpty():
            return
        rows = published(explode_states(parse_polls(polls))).select("poll_id", "pos", *REPORT_COLUMNS)
        write_messages(encode_messages(rows), store.path(batch_id, "topic"), order_by=("poll_id", "pos"),
                       kafka_servers=kafka_servers)
        store.write(batch_id, "polls", polls.select("poll_id"))
        store.commit(batch_id, {})
    finally:
        polls.unpersist()


def run_publish_stream(spark: SparkSession, source: str, work_dir: str | None = None,
                       available_now: bool = False,
                       interval: str = "180 seconds", kafka_servers: str | None = None,
                       max_files_per_trigger: int | None = None):
    """Publish from landed responses every `interval` (180 s, the producer's poll period),
    returning the running query; with available_now, process what has landed, stop, and
    return the published messages decoded back."""
    wd = work_dir or new_work_dir(spark, "publisher")
    store = BatchStore(spark, f"{wd}/state")
    stream = read_landed_stream(spark, source, schemas.POLL_RESPONSE, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: publish_batch(df.sparkSession, store, bid, df, kafka_servers))
              .option("checkpointLocation", f"{wd}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if not available_now:
        return query
    query.awaitTermination()
    return read_topic(spark, store)


def read_topic(spark: SparkSession, store: BatchStore) -> DataFrame:
    """Published messages of committed batches, decoded back."""
    rows = store.committed_rows("topic")
    if rows is None:
        return spark.createDataFrame([], "poll_id bigint, pos int").select(
            "poll_id", "pos", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.REPORT.fields])
    return decode_published(rows).select("poll_id", "pos", *REPORT_COLUMNS)


def stream_publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages published once every landed response has been processed, decoded back."""
    return run_publish_stream(spark, table_path(data_dir, "poll_responses"), available_now=True)
