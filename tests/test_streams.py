"""Streams end with the batch results, whatever the batch cuts and restarts."""

import datetime as dt
import json
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airtrail import schemas
from airtrail.plans import ingest as I
from airtrail.plans.common import stored
from airtrail.streaming import publish as P
from airtrail.streaming import sessions as S
from airtrail.streaming import windows as WI
from airtrail.streaming.state import BatchStore
from tests.landing import land_in_files, messages_table


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_publish_stream_publishes_each_poll_once(spark, odd_dir):
    source, _ = land_in_files(f"{odd_dir}/poll_responses.parquet", 3, order_by="poll_id")
    got = P.run_publish_stream(spark, source, max_files_per_trigger=1, available_now=True)
    _same(got, I.publishable_reports(spark, odd_dir))


def test_window_stream(spark, sf_dir):
    source, _ = land_in_files(f"{sf_dir}/position_messages.parquet", 3)
    got = WI.run_window_stream(spark, source, max_files_per_trigger=1)
    r = stored(spark, sf_dir, ["icao24", "timestamp"]).where(F.col("timestamp").isNotNull())
    want = r.groupBy(F.timestamp_seconds(F.floor(F.col("timestamp") / 600) * 600).alias("window_start")).agg(
        F.countDistinct("icao24").alias("n_aircraft"), F.count(F.lit(1)).alias("n_reports"))
    _same(got, want)


def _closed(flights):
    """Closed flights by aircraft, for comparing a stream with the batch job."""
    return flights.where(F.col("end_time").isNotNull()).select("session_uuid", "callsign", "start_time", "end_time", "route_waypoints")


def _message(code, ts, offset, **fields):
    """A made-up topic message, arriving ten seconds after its time."""
    value = {"icao24": code, "timestamp": ts, "latitude": 46.5, "longitude": 8.0, **fields}
    return {"key": code.encode(), "value": json.dumps(value).encode(), "topic": "positions_raw", "partition": 0, "offset": offset,
            "timestamp": dt.datetime.fromtimestamp(max(ts, 1_777_900_000) + 10, dt.timezone.utc)}


def test_flight_batches_rewrite_only_touched_parts(spark, tmp_path):
    t = 1_777_900_000
    codes = [f"c{i}" for i in range(40)]
    files = [[_message(c, t + 180 * k, 100 * i + k) for i, c in enumerate(codes) for k in range(5)],
             [_message("c7", t + 1020, 5000), _message("c7", t + 86400 * 40, 5001)],
             # A late report bridges the two flights of c8 that this file first leaves apart.
             [_message("c8", t + 3000, 5002)], [_message("c8", t + 1850, 5003, callsign="LATE")]]
    for i, rows in enumerate(files):
        messages_table(rows, str(tmp_path / f"in{i}.parquet"))
    store = BatchStore(spark, str(tmp_path / "state"))
    dim0 = spark.createDataFrame([], schemas.DIM_AIRCRAFTS)
    for i in range(len(files)):
        S.sessions_batch(spark, store, i, spark.read.parquet(str(tmp_path / f"in{i}.parquet")), dim0, lateness_s=0)
    written = [len(list((tmp_path / "state/flights" / f"batch={i}").glob("attempt=*/part=*"))) for i in range(len(files))]
    assert written[0] > 5 and written[1:] == [1, 1, 1]
    flights = {(r["callsign"], int(r["start_time"].timestamp()), len(r["route_waypoints"])) for r in S.current_history(spark, store, dim0).collect()}
    assert flights == {(None, t, 3), (None, t, 4), (None, t + 86400 * 40, 1), ("LATE", t, 5)}
    # The clock stands 40 days later, so c8's late reports change a flight that was handed on before.
    closed = S.closed_flights(spark, store)
    assert closed.count() == len(codes)
    assert [(r["callsign"], int(r["end_time"].timestamp())) for r in closed.where("icao24 = 'c8'").collect()] == [("LATE", t + 3000)]
    handed_on = store.committed_rows("closed_flights").where("icao24 = 'c3'")
    assert handed_on.count() == 1


def test_publish_stream_restart(spark, odd_dir):
    _, paths = land_in_files(f"{odd_dir}/poll_responses.parquet", 3, order_by="poll_id")
    source, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="work-")
    shutil.copy2(paths[0], source)
    P.run_publish_stream(spark, source, work_dir=work, available_now=True)
    for p in paths[1:]:
        shutil.copy2(p, source)
    # Landing the first file again under a new name must not publish its polls twice.
    shutil.copy2(paths[0], os.path.join(source, "again.parquet"))
    os.utime(os.path.join(source, "again.parquet"), (2_000_000, 2_000_000))
    got = P.run_publish_stream(spark, source, work_dir=work, available_now=True)
    _same(got, I.publishable_reports(spark, odd_dir))


def test_window_stream_restart(spark, sf_dir):
    _, paths = land_in_files(f"{sf_dir}/position_messages.parquet", 3)
    source, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="work-")
    shutil.copy2(paths[0], source)
    WI.run_window_stream(spark, source, work_dir=work)
    for p in paths[1:]:
        shutil.copy2(p, source)
    got = WI.run_window_stream(spark, source, work_dir=work)
    want = WI.run_window_stream(spark, f"{sf_dir}/position_messages.parquet")
    _same(got, want)


def test_first_points_are_not_copied_again(spark, monkeypatch):
    """Without earlier flights, the batch's points are read as they were written."""
    pts = spark.sql("SELECT 'c1' AS icao24, id * 60 AS ts, 1.0D AS lat, 2.0D AS lon, 'A1' AS callsign, id AS _arrival FROM range(1, 11)")

    def copied(*args, **kwargs):
        raise AssertionError("points were copied")

    monkeypatch.setattr(type(pts), "checkpoint", copied)
    (flight,) = S._continue(None, pts, None, schemas.SESSION_GAP_S).collect()
    assert (flight["start_ts"], flight["last_ts"], [w["ts"] for w in flight["route_waypoints"]]) == (60, 600, [60, 360])
