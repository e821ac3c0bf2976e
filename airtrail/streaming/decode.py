"""Continuous decoding of the topic into an append-only table of typed reports.

Each micro-batch drops messages already processed, decodes the rest once and writes them into
a folder of its own; only committed folders are read, so the table neither loses nor repeats a
message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtrail.operators.decode import DECODED_COLUMNS, decode_messages
from airtrail.session import new_work_dir
from airtrail.sources.topic import read_topic_stream
from airtrail.sources.tables import table_path
from airtrail.streaming.state import BatchStore, advance, new_messages


def decode_batch(store: BatchStore, batch_id: int, batch_df: DataFrame) -> None:
    prev = store.last_committed(before=batch_id)
    high_water = prev[1]["high_water"] if prev else {}
    decoded = decode_messages(new_messages(store, batch_id, batch_df, high_water)).select(*DECODED_COLUMNS)
    store.write(batch_id, "reports", decoded)
    written = store.read(store.ref(batch_id), "reports")
    if not written.isEmpty():
        store.commit(batch_id, {"high_water": advance(store, batch_id, high_water, written)})


def read_decoded(spark: SparkSession, store: BatchStore) -> DataFrame:
    """The decoded table: committed batches only."""
    rows = store.committed_rows("reports")
    if rows is None:
        return spark.createDataFrame([], _empty_schema(spark))
    return rows.select(*DECODED_COLUMNS)


def _empty_schema(spark: SparkSession):
    from airtrail import schemas
    empty = spark.createDataFrame([], schemas.TOPIC_MESSAGE)
    return decode_messages(empty).select(*DECODED_COLUMNS).schema


def run_decode_stream(spark: SparkSession, source: str, work_dir: str | None = None,
                      kafka_servers: str | None = None, available_now: bool = True,
                      interval: str = "180 seconds", max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode everything that has landed (or keep running with a processing-time trigger)."""
    wd = work_dir or new_work_dir(spark, "decoded_stream")
    store = BatchStore(spark, f"{wd}/state")
    stream = read_topic_stream(spark, source, kafka_servers=kafka_servers,
                               max_files_per_trigger=max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: decode_batch(store, bid, df))
              .option("checkpointLocation", f"{wd}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if not available_now:
        return query
    query.awaitTermination()
    return read_decoded(spark, store)


def stream_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded report table after the stream consumed the whole topic."""
    return run_decode_stream(spark, table_path(data_dir, "position_messages"))
