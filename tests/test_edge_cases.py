"""Edge cases on small rows built by the tests."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from airtrail.functions import normalize_callsign
from airtrail.operators.decode import decode_messages, with_fault
from airtrail.plans import ingest as I
from airtrail.plans import quality as Q
from airtrail.schemas import TOPIC_MESSAGE

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)

# One 17-slot state vector as the position API sends it (a made-up aircraft).
VECTOR = ["4b17aa", " SWR 81K ", "Switzerland", 1_777_900_000, 1_777_900_004, 7.25, 46.75, 3100.5, False, 110.0, 271.5, -2.5, None, 3180.0, "2041", False, 0]


def _folder_with(tables: dict) -> str:
    d = tempfile.mkdtemp(prefix="edge-")
    for name, table in tables.items():
        pq.write_table(table, os.path.join(d, f"{name}.parquet"))
    return d


def _polls(rows):
    schema = pa.schema([("poll_id", pa.int64()), ("polled_at", pa.timestamp("us", tz="UTC")),
                        ("status_code", pa.int32()), ("body", pa.string())])
    return pa.Table.from_pylist([{"poll_id": i, "polled_at": T0, "status_code": s, "body": b}
                                 for i, s, b in rows], schema=schema)


def _empty_warehouse(sf_dir):
    return {t: pq.read_table(f"{sf_dir}/{t}.parquet").slice(0, 0)
            for t in ("dim_aircrafts", "live_status", "flight_sessions", "delete_requests")}


def test_bad_responses_give_no_rows(spark, sf_dir):
    polls = _polls([(1, 429, "{}"), (2, 500, json.dumps({"states": [VECTOR]})), (3, None, None),
                    (4, 200, "<html>oops</html>"), (5, 200, "{}"), (6, 200, '{"states": null}'),
                    (7, 200, '{"states": []}'), (8, 200, json.dumps({"states": [VECTOR[:10], 5]}))])
    d = _folder_with({"poll_responses": polls})
    assert I.publishable_reports(spark, d).count() == 0
    reasons = {(r["poll_id"], r["pos"]): r["reason"] for r in I.reject_bad_vectors(spark, d).collect()}
    assert reasons == {(1, None): "status", (2, None): "status", (3, None): "status", (4, None): "body",
                       (5, None): "no_states", (6, None): "no_states", (7, None): "no_states",
                       (8, 0): "short_vector", (8, 1): "short_vector"}


def test_position_filters_and_number_kinds(spark, sf_dir):
    zero_lon = VECTOR[:5] + [0.0] + VECTOR[6:]
    no_lon = VECTOR[:5] + [None] + VECTOR[6:]
    text_num = VECTOR[:5] + ["7.25"] + VECTOR[6:]
    polls = _polls([(1, 200, json.dumps({"states": [zero_lon, no_lon, text_num, VECTOR]}))])
    d = _folder_with({"poll_responses": polls})
    assert [r["pos"] for r in I.publishable_reports(spark, d).collect()] == [3]
    assert sorted(r["pos"] for r in I.explode_poll_states(spark, d).collect()) == [0, 1, 2, 3]


def test_callsign_normalization(spark):
    df = spark.createDataFrame([("DLH123  ",), ("\tA B\n",), ("",), (None,), ("        ",), ("　X ",)], "c string")
    once = [r[0] for r in df.select(normalize_callsign(F.col("c"))).collect()]
    assert once == ["DLH123", "A B", None, None, "", "X"]
    twice = [r[0] for r in df.select(normalize_callsign(normalize_callsign(F.col("c")))).collect()]
    assert twice[4] is None


def _messages(spark, payloads):
    rows = [(None, None if p is None else p.encode(), "t", 0, i, T0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


def test_payload_kinds(spark):
    # Made-up payloads exercising malformed input and fields of the wrong JSON kind.
    payloads = ['{bad', '', None, '[1,2,3]', 'null',
                '{"icao24": 7, "velocity": "fast", "longitude": "1.5", "latitude": 46.0, "timestamp": 1.5}',
                '{"ICAO24": "abc", "latitude": 46.0, "longitude": 7.0, "extra": 1}',
                '{"icao24": "a", "latitude": NaN, "longitude": 7.0, "callsign": true}',
                '{"icao24": "b", "latitude": "NaN", "longitude": 7.0, "altitude": null}']
    out = {r["offset"]: r for r in with_fault(decode_messages(_messages(spark, payloads))).collect()}
    for i in range(5):
        assert out[i]["reason"] == "unparsable" and out[i]["latitude"] is None
    r = out[5]
    assert (r["icao24"], r["velocity"], r["longitude"], r["latitude"], r["timestamp"]) == ("7", None, None, 46.0, None)
    assert r["reason"] == "no_position"
    assert out[6]["icao24"] is None and out[6]["reason"] == "no_icao24"
    assert out[7]["latitude"] != out[7]["latitude"] and out[7]["callsign"] is None and out[7]["accepted"]
    assert out[8]["latitude"] is None and out[8]["reason"] == "no_position"


def test_delete_rules(spark, sf_dir):
    dim = pa.table({"aircraft_id": pa.array([1, 2, 3], pa.int64()), "transponder_hex": ["a", "b", "c"],
                    "origin_country": ["X", "Y", "Z"],
                    "created_at": pa.array([dt.datetime(2026, 1, 1)] * 3, pa.timestamp("us"))})
    live = pq.read_table(f"{sf_dir}/live_status.parquet").slice(0, 0)
    live = pa.concat_tables([live, pa.Table.from_pylist(
        [{"aircraft_ref_id": 1}, {"aircraft_ref_id": 2}, {"aircraft_ref_id": 9}], schema=live.schema)])
    sessions = pq.read_table(f"{sf_dir}/flight_sessions.parquet").slice(0, 0)
    sessions = pa.concat_tables([sessions, pa.Table.from_pylist(
        [{"session_uuid": "s1", "aircraft_ref_id": 2, "start_time": T0, "route_waypoints": []}],
        schema=sessions.schema)])
    requests = pa.Table.from_pylist(
        [{"request_id": 1, "aircraft_id": 1, "requested_at": T0}, {"request_id": 2, "aircraft_id": 1, "requested_at": T0},
         {"request_id": 3, "aircraft_id": 2, "requested_at": T0}, {"request_id": 4, "aircraft_id": None, "requested_at": T0},
         {"request_id": 5, "aircraft_id": 9, "requested_at": T0}],
        schema=pq.read_table(f"{sf_dir}/delete_requests.parquet").schema)
    d = _folder_with({"dim_aircrafts": dim, "live_status": live, "flight_sessions": sessions,
                      "delete_requests": requests})
    removed = sorted(tuple(r) for r in Q.cascade_delete(spark, d).collect())
    assert removed == [("dim_aircrafts", 1), ("live_status", 1)]
    assert [tuple(r) for r in Q.restrict_delete(spark, d).collect()] == [(2, 1, 1)]
    outcomes = {r["request_id"]: r["outcome"] for r in Q.delete_request_outcomes(spark, d).collect()}
    assert outcomes == {1: "deleted", 2: "repeat", 3: "refused", 4: "no_id", 5: "unknown"}


def test_create_tables_only_where_missing(spark, tmp_path):
    from airtrail import schemas
    from airtrail.sources.tables import create_tables

    folder = str(tmp_path)
    create_tables(spark, folder)
    for name, schema in (("dim_aircrafts", schemas.DIM_AIRCRAFTS), ("live_status", schemas.LIVE_STATUS),
                         ("flight_sessions", schemas.FLIGHT_SESSIONS)):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        assert table.count() == 0 and [f.name for f in table.schema.fields] == schema.fieldNames()
    # A table that already holds rows is left as it is.
    spark.createDataFrame([(1, "x", 1.0, 2.0, None, None, None, 5)], schemas.LIVE_STATUS) \
        .write.mode("append").parquet(f"{folder}/live_status.parquet")
    create_tables(spark, folder)
    assert spark.read.parquet(f"{folder}/live_status.parquet").count() == 1
