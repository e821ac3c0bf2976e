"""Flight history as a stream.

Each micro-batch appends its points (one per aircraft and second, by day) and continues only
the flights that they touch. A flight is taken up again at its last route point before the
earliest new point: what was kept before stays, so a batch reads back minutes of a flight that
lasts for months. Reports may arrive in any order; late ones join the flight their time belongs
to and may bridge two.

The flight table is divided by a hash of the aircraft, and a batch writes only the parts that
hold touched aircraft. The commit record names the batch that wrote each part last.

stream_flight_sessions keeps the whole history. stream_closed_flights hands on each flight when
it closes: a small table of open flights holds everything that may still close, and the clock
that closes them counts no report as newer than its arrival, so a wrong time in the future
closes nothing. A flight that reports reach after it was handed on is handed on again, and one
that became part of another flight is withdrawn.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail import schemas
from airtrail.functions import epoch_day, has_time, instant_seconds, normalize_callsign
from airtrail.operators.decode import ARRIVAL_ORDER, arrival_key, decode_messages, stored_reports
from airtrail.operators.history import end_time, joined_route, session_uuid, sessionize, thin_days, utc_day
from airtrail.operators.warehouse import code_ids, first_per_code, merge_dimension
from airtrail.session import new_work_dir, shared_dir
from airtrail.sources import read_dim_aircrafts
from airtrail.sources.tables import table_path
from airtrail.sources.topic import read_topic_stream
from airtrail.streaming.state import BatchStore, advance, new_messages

PARTS = 16
ALLOWED_LATENESS_S = 3600
_FLIGHT = ("icao24", "start_ts", "last_ts", "callsign", "callsign_ts", "route_waypoints")
_REPORT = (*ARRIVAL_ORDER, "accepted", "icao24", "callsign", "origin_country", "latitude", "longitude", "timestamp")
_START = {"high_water": {}, "as_of": None, "clock": None, "dim": None, "parts": {}, "n_parts": None, "open": None}


def _batch_points(reports: DataFrame) -> DataFrame:
    """The batch's points, keeping each one's arrival position for cross-batch ties."""
    last = F.max_by(F.struct("latitude", "longitude", "callsign", arrival_key().alias("_arrival")), arrival_key())
    return (reports.where(has_time(F.col("timestamp")))
            .groupBy("icao24", F.col("timestamp").alias("ts")).agg(last.alias("_p"))
            .select("icao24", "ts", F.col("_p.latitude").alias("lat"), F.col("_p.longitude").alias("lon"),
                    normalize_callsign(F.col("_p.callsign")).alias("callsign"), F.col("_p._arrival").alias("_arrival")))


def _part(n_parts: int) -> Column:
    return F.pmod(F.hash("icao24"), F.lit(n_parts)).alias("part")


def _touched_flights(flights: DataFrame, pts: DataFrame, gap_s: int) -> DataFrame:
    """Stored flights that new points continue, precede or change, with `resume`: the time from
    which their points are needed again."""
    runs = sessionize(pts.select("icao24", "ts"), gap_s=gap_s).groupBy("icao24", "session_start").agg(F.max("ts").alias("_to"))
    near = (F.col("session_start") <= F.col("last_ts") + gap_s) & (F.col("_to") >= F.col("start_ts") - gap_s)
    first = (flights.select("icao24", "start_ts", "last_ts").join(runs, "icao24").where(near)
             .groupBy("icao24", "start_ts").agg(F.min("session_start").alias("_from")))
    kept_before = F.array_max(F.transform(F.filter("route_waypoints", lambda w: w["ts"] <= F.col("_from")), lambda w: w["ts"]))
    return flights.join(first, ["icao24", "start_ts"]).withColumn("resume", F.coalesce(kept_before, "start_ts")).drop("_from")


def _continue(touched: DataFrame | None, pts: DataFrame, earlier: DataFrame | None, gap_s: int) -> DataFrame:
    """The flights that new points belong to, put together with what was known of them."""
    columns = ("icao24", "ts", "lat", "lon", "callsign", "_arrival")
    latest = pts.select(*columns[:-1])  # one per aircraft and second, and already written
    if touched is not None and earlier is not None:
        spans = touched.select("icao24", "resume", "last_ts")
        days = [r[0] for r in spans.select(F.explode(F.sequence(epoch_day(F.col("resume")), epoch_day(F.col("last_ts"))))).distinct().collect()]
        again = earlier.where(F.col("day").isin(days)).join(spans, "icao24").where(F.col("ts").between(F.col("resume"), F.col("last_ts")))
        latest = (pts.select(*columns).unionByName(again.select(*columns))
                  .groupBy("icao24", "ts").agg(F.max_by(F.struct("lat", "lon", "callsign"), "_arrival").alias("_p"))
                  .select("icao24", "ts", "_p.*").checkpoint(eager=True))
    days = sessionize(latest, gap_s=gap_s).groupBy("icao24", F.col("session_start").alias("start_ts"), utc_day()).agg(
        F.max("ts").alias("last_ts"), F.min(F.when(F.col("callsign").isNotNull(), F.struct("ts", "callsign"))).alias("_named"),
        F.array_sort(F.collect_list(F.struct("ts", "lat", "lon"))).alias("points"))
    flights = thin_days(days, ["icao24", "start_ts"]).groupBy("icao24", "start_ts").agg(
        F.max("last_ts").alias("last_ts"), F.min("_named").alias("_named"), joined_route().alias("route_waypoints")).select(
        "icao24", "start_ts", "last_ts", F.col("_named.callsign").alias("callsign"), F.col("_named.ts").alias("callsign_ts"), "route_waypoints")
    if touched is None:
        return flights
    # A flight that was taken up in its middle starts there; its head is put back.
    head = touched.where("resume > start_ts").select(
        "icao24", F.col("resume").alias("start_ts"), F.col("start_ts").alias("_start"),
        F.when(F.col("callsign_ts") < F.col("resume"), F.struct("callsign", "callsign_ts")).alias("_named"),
        F.filter("route_waypoints", lambda w: w["ts"] < F.col("resume")).alias("_route"))
    none = F.array().cast("array<struct<ts:bigint,lat:double,lon:double>>")
    return flights.join(head, ["icao24", "start_ts"], "left").select(
        "icao24", F.coalesce("_start", "start_ts").alias("start_ts"), "last_ts", F.coalesce("_named.callsign", "callsign").alias("callsign"),
        F.coalesce("_named.callsign_ts", "callsign_ts").alias("callsign_ts"),
        F.concat(F.coalesce("_route", none), "route_waypoints").alias("route_waypoints"))


def _flights(store: BatchStore, refs: dict[str, dict], parts: list[int] | None = None) -> DataFrame | None:
    """The flight table, or some of its parts."""
    table = store.read_parts("flights", "part", refs, parts)
    return None if table is None else table.select(*_FLIGHT)


def _hand_on(store: BatchStore, batch_id: int, info: dict, clock: int, changed: DataFrame | None, replaced: DataFrame | None,
             wait_s: int) -> None:
    """Write the flights that close by now, the open ones, and those handed on before that are no more."""
    keys = ["icao24", "start_ts"]
    still = store.read(info["open"], "open_flights") if info["open"] else None
    if still is not None and replaced is not None:
        still = still.join(replaced.select(*keys), keys, "left_anti")
    current = reduce(DataFrame.unionByName, [t for t in (still, changed) if t is not None])
    closes = F.col("last_ts") < clock - wait_s
    store.write(batch_id, "open_flights", current.where(~closes).select(*_FLIGHT))
    closed = current.where(closes).select(*_FLIGHT)
    store.write(batch_id, "closed_flights", closed)
    if replaced is not None and info["clock"] is not None:
        handed_on = replaced.where(F.col("last_ts") < info["clock"] - wait_s).select(*keys)
        store.write(batch_id, "withdrawn_flights", handed_on.join(closed.select(*keys), keys, "left_anti"))


def sessions_batch(spark: SparkSession, store: BatchStore, batch_id: int, batch_df: DataFrame, dim0: DataFrame | None,
                   gap_s: int = schemas.SESSION_GAP_S, n_parts: int = PARTS, lateness_s: int | None = None) -> None:
    """Apply one micro-batch. With dim0, keep the aircraft dimension too; with lateness_s, hand on closed flights."""
    shared_dir(spark)
    prev = store.last_committed(before=batch_id)
    info = dict(prev[1] if prev else _START)
    n_parts = info["n_parts"] or n_parts
    fresh = decode_messages(new_messages(store, batch_id, batch_df, info["high_water"])).select(*_REPORT).cache()
    try:
        if fresh.isEmpty():
            return
        new = dict(info, n_parts=n_parts, high_water=advance(store, batch_id, info["high_water"], fresh))
        reports = stored_reports(fresh)
        if dim0 is not None and not reports.isEmpty():
            known = store.read(info["dim"], "dim_aircrafts") if info["dim"] else dim0
            when = fresh.agg(F.max("arrival").cast("timestamp_ntz")).first()[0] or _dt.datetime(1970, 1, 1)
            store.write(batch_id, "dim_aircrafts", merge_dimension(known, first_per_code(reports, ["origin_country"]).select("icao24", F.struct(*ARRIVAL_ORDER, "origin_country").alias("first")), when))
            new["dim"] = store.ref(batch_id)
        pts = _batch_points(reports).withColumn("day", epoch_day(F.col("ts")))
        pts = spark.read.schema(pts.schema).parquet(store.write(batch_id, "points", pts.hint("rebalance", "day"), partition_by=["day"]))
        seen = F.least("ts", instant_seconds(F.col("_arrival.arrival")))
        newest, clock, parts = pts.agg(F.max("ts"), F.max(seen), F.collect_set(_part(n_parts))).first()
        if newest is not None:
            new["as_of"] = max(int(newest), info["as_of"]) if info["as_of"] is not None else int(newest)
            new["clock"] = max(int(clock), info["clock"]) if info["clock"] is not None else int(clock)
            old = _flights(store, info["parts"], parts)
            touched = _touched_flights(old, pts, gap_s).checkpoint(eager=True) if old is not None else None
            changed = _continue(touched, pts, store.committed_rows("points", before=batch_id), gap_s).checkpoint(eager=True)
            table = changed
            if old is not None:
                table = old.join(touched.select("icao24", "start_ts"), ["icao24", "start_ts"], "left_anti").unionByName(changed)
            store.write(batch_id, "flights", table.withColumn("part", _part(n_parts)).hint("rebalance", "part"), partition_by=["part"])
            new["parts"] = info["parts"] | {str(part): store.ref(batch_id) for part in parts}
            if lateness_s is not None:
                _hand_on(store, batch_id, info, new["clock"], changed, touched, gap_s + lateness_s)
                new["open"] = store.ref(batch_id)
        store.commit(batch_id, new)
    finally:
        fresh.unpersist()


def current_history(spark: SparkSession, store: BatchStore, dim0: DataFrame) -> DataFrame:
    """The flight history table as of the newest committed batch."""
    last = store.last_committed()
    flights = _flights(store, last[1]["parts"]) if last else None
    if flights is None:
        return spark.createDataFrame([], schemas.FLIGHT_SESSIONS)
    ids = code_ids(store.read(last[1]["dim"], "dim_aircrafts")).withColumnRenamed("transponder_hex", "icao24")
    return flights.join(ids, "icao24").select(
        session_uuid(F.col("icao24"), F.col("start_ts")).alias("session_uuid"), F.col("aircraft_id").alias("aircraft_ref_id"), "callsign",
        F.timestamp_seconds("start_ts").alias("start_time"), end_time(F.col("last_ts"), last[1]["as_of"]).alias("end_time"), "route_waypoints")


def closed_flights(spark: SparkSession, store: BatchStore, gap_s: int = schemas.SESSION_GAP_S) -> DataFrame:
    """Every flight closed so far, as last handed on, and those that only wait for late reports."""
    last = store.last_committed()
    flights = spark.createDataFrame([], "icao24 string, start_ts bigint, last_ts bigint, callsign string, callsign_ts bigint, "
                                        "route_waypoints array<struct<ts:bigint,lat:double,lon:double>>")
    if last is not None and last[1]["open"]:
        events = store.committed_rows("closed_flights").withColumn("flight", F.struct(*_FLIGHT)).select("icao24", "start_ts", "batch", "flight")
        withdrawn = store.committed_rows("withdrawn_flights")
        if withdrawn is not None:
            events = events.unionByName(withdrawn.select("icao24", "start_ts", "batch"), allowMissingColumns=True)
        newest = events.groupBy("icao24", "start_ts").agg(F.max_by("flight", "batch").alias("flight"))
        waiting = store.read(last[1]["open"], "open_flights").where(F.col("last_ts") < last[1]["clock"] - gap_s)
        flights = newest.where(F.col("flight").isNotNull()).select("flight.*").unionByName(waiting)
    return flights.select(session_uuid(F.col("icao24"), F.col("start_ts")).alias("session_uuid"), "icao24", "callsign",
                          F.timestamp_seconds("start_ts").alias("start_time"), F.timestamp_seconds("last_ts").alias("end_time"), "route_waypoints")


def _run(spark: SparkSession, source: str, wd: str, kafka_servers: str | None, available_now: bool, interval: str,
         max_files_per_trigger: int | None, apply) -> object:
    stream = read_topic_stream(spark, source, kafka_servers=kafka_servers, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{wd}/checkpoint")
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
    if available_now:
        query.awaitTermination()
    return query


def run_sessions_stream(spark: SparkSession, data_dir: str, source: str | None = None, work_dir: str | None = None,
                        kafka_servers: str | None = None, available_now: bool = True,
                        interval: str = "180 seconds", max_files_per_trigger: int | None = None):
    wd = work_dir or new_work_dir(spark, "sessions_stream")
    store = BatchStore(spark, f"{wd}/state")
    dim0 = read_dim_aircrafts(spark, data_dir)
    query = _run(spark, source or table_path(data_dir, "position_messages"), wd, kafka_servers, available_now, interval, max_files_per_trigger,
                 lambda df, bid: sessions_batch(df.sparkSession, store, bid, df, dim0))
    return current_history(spark, store, dim0) if available_now else query


def stream_flight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight history after the stream consumed the whole topic."""
    return run_sessions_stream(spark, data_dir)


def run_closed_flights_stream(spark: SparkSession, source: str, work_dir: str | None = None,
                              kafka_servers: str | None = None, available_now: bool = True, interval: str = "180 seconds",
                              lateness_s: int = ALLOWED_LATENESS_S, max_files_per_trigger: int | None = None):
    """Hand on each flight once lateness_s have passed since it closed. Each batch's flights are in
    its folder of closed_flights; the result is their newest state."""
    wd = work_dir or new_work_dir(spark, "closed_flights")
    store = BatchStore(spark, f"{wd}/state")
    query = _run(spark, source, wd, kafka_servers, available_now, interval, max_files_per_trigger,
                 lambda df, bid: sessions_batch(df.sparkSession, store, bid, df, None, lateness_s=lateness_s))
    return closed_flights(spark, store) if available_now else query


def stream_closed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flights that closed while the stream consumed the whole topic."""
    return run_closed_flights_stream(spark, table_path(data_dir, "position_messages"))
