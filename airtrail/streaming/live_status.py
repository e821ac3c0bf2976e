"""The processor: keep the aircraft dimension and the live status current, batch by batch.

Every micro-batch merges its stored reports into the dimension, then into the live
status, as the batch jobs do. Both tables of a batch are written to one version folder
before its commit record, so a batch changes both tables or neither. A live row keeps
the arrival position of the report that wrote it, so a late copy never overwrites a
later arrival, whatever the batch cuts.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail import schemas
from airtrail.operators.decode import DECODED_COLUMNS, decode_messages, stored_reports, with_fault
from airtrail.operators.warehouse import code_summary, live_updates, merge_dimension
from airtrail.session import new_work_dir, shared_dir
from airtrail.sources import read_dim_aircrafts, read_live_status
from airtrail.sources.tables import table_path
from airtrail.sources.topic import read_topic_stream
from airtrail.streaming.state import BatchStore, advance, new_messages

LOG = logging.getLogger("airtrail.processor")

QUARANTINE = "quarantine"
DROP_BATCH = "drop_batch"


def _upsert_ordered(live: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace a live row only with a report that arrived after the one that wrote it."""
    cur = live.select("aircraft_ref_id", F.col("_arrival").alias("_cur"))
    fresh = (updates.join(cur, "aircraft_ref_id", "left")
             .where(F.col("_cur").isNull() | (F.col("_arrival") > F.col("_cur"))).drop("_cur"))
    kept = live.join(fresh.select("aircraft_ref_id"), "aircraft_ref_id", "left_anti")
    return kept.select(*fresh.columns).unionByName(fresh)


def merge_batch(spark: SparkSession, store: BatchStore, batch_id: int, messages: DataFrame,
                initial_dim: DataFrame, initial_live: DataFrame, mode: str = QUARANTINE,
                batch_time: _dt.datetime | None = None, extra: dict | None = None) -> bool:
    """Merge one batch of landed messages into the versioned dimension and live tables.

    Returns False for an empty batch, which changes nothing and commits nothing."""
    prev = store.last_committed(before=batch_id)
    info = prev[1] if prev else {"tables": None, "high_water": {}}
    decoded = decode_messages(new_messages(store, batch_id, messages, info["high_water"])).cache()
    try:
        if decoded.isEmpty():
            return False
        high_water = advance(store, batch_id, info["high_water"], decoded)
        counts = with_fault(decoded).agg(
            F.count_if(F.col("accepted")).alias("received"),
            F.count_if(F.col("reason").isNull()).alias("stored")).first()
        LOG.info("batch %s: %s reports received, %s stored", batch_id, counts["received"], counts["stored"])
        tables = info["tables"]
        faulty = with_fault(decoded).where(F.col("reason") == "too_long")
        has_fault = not faulty.isEmpty()
        if not (mode == DROP_BATCH and has_fault):
            reports = stored_reports(decoded)
            if not reports.isEmpty():
                shared_dir(spark)
                summary = code_summary(reports).checkpoint(eager=True)
                if tables is None:
                    dim = initial_dim.select(*schemas.DIM_COLUMNS)
                    live = initial_live.select(*schemas.LIVE_COLUMNS).withColumn(
                        "_arrival", F.lit(None).cast("struct<arrival:timestamp,partition:int,offset:bigint>"))
                else:
                    dim = store.read(tables, "dim_aircrafts")
                    live = store.read(tables, "live_status")
                when = batch_time or decoded.agg(F.max("arrival").cast("timestamp_ntz")).first()[0]
                store.write(batch_id, "dim_aircrafts", merge_dimension(dim, summary, when))
                merged_dim = store.read(store.ref(batch_id), "dim_aircrafts")
                updates = live_updates(summary, merged_dim, keep_order=True)
                store.write(batch_id, "live_status", _upsert_ordered(live, updates))
                tables = store.ref(batch_id)
            if has_fault:
                store.write(batch_id, "quarantine", faulty.select(*DECODED_COLUMNS, "reason"))
        store.commit(batch_id, {**(extra or {}), "tables": tables, "high_water": high_water,
                                "received": int(counts["received"]), "stored": int(counts["stored"])})
        return True
    finally:
        decoded.unpersist()


def final_tables(spark: SparkSession, store: BatchStore, initial_dim: DataFrame,
                 initial_live: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The dimension and live status as of the newest committed batch."""
    last = store.last_committed()
    if last is None or last[1]["tables"] is None:
        return initial_dim.select(*schemas.DIM_COLUMNS), initial_live.select(*schemas.LIVE_COLUMNS)
    ref = last[1]["tables"]
    return (store.read(ref, "dim_aircrafts").select(*schemas.DIM_COLUMNS),
            store.read(ref, "live_status").select(*schemas.LIVE_COLUMNS))


def start_live_status_stream(spark: SparkSession, source: str, data_dir: str, work_dir: str,
                             mode: str = QUARANTINE, kafka_servers: str | None = None,
                             available_now: bool = True, interval: str = "180 seconds",
                             max_files_per_trigger: int | None = None):
    """Start the processor's stream; state lives in work_dir (tables and checkpoint)."""
    store = BatchStore(spark, f"{work_dir}/tables")
    dim0 = read_dim_aircrafts(spark, data_dir)
    live0 = read_live_status(spark, data_dir)
    stream = read_topic_stream(spark, source, kafka_servers=kafka_servers,
                               max_files_per_trigger=max_files_per_trigger)

    def each_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(batch_df.sparkSession, store, batch_id, batch_df, dim0, live0, mode)

    writer = (stream.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(), store


def run_live_status_stream(spark: SparkSession, data_dir: str, mode: str = QUARANTINE,
                           work_dir: str | None = None, source: str | None = None,
                           max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Consume everything landed so far and return the final (dimension, live status)."""
    wd = work_dir or new_work_dir(spark, "processor")
    query, store = start_live_status_stream(spark, source or table_path(data_dir, "position_messages"), data_dir, wd, mode,
                                            max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return final_tables(spark, store, read_dim_aircrafts(spark, data_dir), read_live_status(spark, data_dir))


def stream_live_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final live status after the stream consumed the whole topic."""
    return run_live_status_stream(spark, data_dir)[1]


def stream_aircraft_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final dimension after the stream consumed the whole topic."""
    return run_live_status_stream(spark, data_dir)[0]

