"""Bounded replays of the whole topic, and the all-or-nothing processor mode in batch."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.functions import instant_seconds
from airtrail.operators.decode import (
    ARRIVAL_ORDER, decode_messages, distinct_messages, stored_reports, with_fault,
)
from airtrail.operators.ranking import number_rows
from airtrail.operators.warehouse import code_summary, live_updates, merge_dimension, upsert_live
from airtrail.plans.common import default_batch_time
from airtrail.session import new_work_dir, shared_dir
from airtrail.sources import read_dim_aircrafts, read_live_status, read_position_messages
from airtrail.streaming.live_status import final_tables, merge_batch
from airtrail.streaming.state import BatchStore


def range_starts(messages: DataFrame, k: int) -> list[list]:
    """Arrival positions (microseconds, partition, offset) at which ranges 2 to k begin, so that
    k ranges of the arrival order hold nearly equal numbers of messages. Only positions are
    numbered, in parallel; payloads are not read."""
    positions = messages.select(F.unix_micros("timestamp").alias("arrival"), "partition", "offset").distinct()
    numbered = number_rows(positions, list(ARRIVAL_ORDER), start=0, out_col="_rn")
    n = numbered.count()
    firsts = sorted({-(-n * r // k) for r in range(1, k)} - {0, n})
    rows = numbered.where(F.col("_rn").isin(firsts)).orderBy("_rn").select(*ARRIVAL_ORDER).collect()
    return [list(r) for r in rows]


def in_range(messages: DataFrame, starts: list[list], r: int) -> DataFrame:
    """Messages from the start of range r up to the next range's."""
    position = F.struct(F.unix_micros("timestamp").alias("a"), F.col("partition").alias("p"), F.col("offset").alias("o"))

    def at(start: list):
        arrival, partition, offset = start
        return F.struct(F.lit(arrival).cast("bigint").alias("a"), F.lit(partition).cast("int").alias("p"), F.lit(offset).cast("bigint").alias("o"))

    if r > 0:
        messages = messages.where(position >= at(starts[r - 1]))
    return messages.where(position < at(starts[r])) if r < len(starts) else messages


def backfill(spark: SparkSession, data_dir: str, k: int, work_dir: str | None = None,
             max_ranges: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Replay the topic into the dimension and live status in k successive ranges.

    Each range is merged as one batch and both tables are written after it, with the ranges'
    boundaries in its commit record. A rerun resumes after the last committed range with those
    boundaries, whatever its own k; max_ranges stops a run after so many ranges. Returns the
    (dimension, live status) so far.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    wd = work_dir or new_work_dir(spark, "backfill")
    store = BatchStore(spark, f"{wd}/tables")
    messages = read_position_messages(spark, data_dir)
    done = store.last_committed()
    starts = range_starts(messages, k) if done is None else done[1]["starts"]
    dim0 = read_dim_aircrafts(spark, data_dir)
    live0 = read_live_status(spark, data_dir)
    first = 0 if done is None else done[0] + 1
    last = len(starts) + 1 if max_ranges is None else min(first + max_ranges, len(starts) + 1)
    for r in range(first, last):
        merge_batch(spark, store, r, in_range(messages, starts, r), dim0, live0, extra={"starts": starts})
    return final_tables(spark, store, dim0, live0)


def backfill_in_batches(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The live status after replaying the whole topic in k bounded batches."""
    return backfill(spark, data_dir, k)[1]


def live_status_drop_batch(spark: SparkSession, data_dir: str, interval_s: int = 180,
                           batch_time: _dt.datetime | None = None) -> DataFrame:
    """The live status of the all-or-nothing processor with batches of interval_s of
    broker time: a batch holding any stored-length fault is lost whole.

    Merging batch after batch in arrival order gives the same tables as merging all
    kept batches at once (first arrival fixes ids and countries, last arrival wins), so
    this runs as one set-based job: find the faulty batches, drop their messages, merge.
    Both tables are written before one commit record, so readers see both changes or neither.
    """
    decoded = decode_messages(distinct_messages(read_position_messages(spark, data_dir)))
    batch_no = F.floor(instant_seconds(F.col("arrival")) / interval_s)
    d = with_fault(decoded).withColumn("_batch", batch_no)
    bad = d.where(F.col("reason") == "too_long").select("_batch").distinct()
    kept = d.join(bad, "_batch", "left_anti").drop("_batch", "reason")
    shared_dir(spark)
    summary = code_summary(stored_reports(kept)).checkpoint(eager=True)
    when = batch_time or default_batch_time(spark, data_dir)
    store = BatchStore(spark, new_work_dir(spark, "drop_batch"))
    store.write(0, "dim_aircrafts", merge_dimension(read_dim_aircrafts(spark, data_dir), summary, when))
    dim = store.read(store.ref(0), "dim_aircrafts")
    store.write(0, "live_status", upsert_live(read_live_status(spark, data_dir), live_updates(summary, dim)))
    store.commit(0, {"tables": store.ref(0)})
    return store.read(store.ref(0), "live_status")
