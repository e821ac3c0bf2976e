"""Repair of repeated aircraft, and the load straight from API responses, on small made-up tables."""

import json

import pyarrow as pa

from airtrail.plans import ingest as I
from airtrail.plans import quality as Q
from tests.test_edge_cases import VECTOR, _empty_warehouse, _folder_with, _polls


def _rows(table, rows):
    return pa.Table.from_pylist([dict(zip(table.column_names, r)) for r in rows], schema=table.schema)


def test_repair_redirects_and_is_final(spark, sf_dir, tmp_path):
    empty = _empty_warehouse(sf_dir)
    d = _folder_with({
        **empty,
        "dim_aircrafts": _rows(empty["dim_aircrafts"], [(4, "aa1"), (2, "aa1"), (9, "aa1"), (5, "AA1"), (6, None), (7, None)]),
        "live_status": _rows(empty["live_status"], [(2, "OLD", 1.0, 1.0, None, None, None, None),
                                                    (9, "NEW", 2.0, 2.0, None, None, None, 50),
                                                    (4, "TIE", 3.0, 3.0, None, None, None, 50),
                                                    (77, "LOST", 4.0, 4.0, None, None, None, 1)]),
        "flight_sessions": _rows(empty["flight_sessions"], [("u1", 9), ("u2", 9), ("u3", 2), ("u4", None), ("u5", 77)]),
    })
    out = str(tmp_path / "out")
    removed = {tuple(r) for r in Q.repair_duplicate_aircraft(spark, d, out).collect()}
    assert removed == {(4, 2, "aa1", 0, 4), (9, 2, "aa1", 2, 4)}
    table = {t: spark.read.parquet(f"{out}/{t}.parquet").collect() for t in ("dim_aircrafts", "live_status", "flight_sessions")}
    assert sorted(r["aircraft_id"] for r in table["dim_aircrafts"]) == [2, 5, 6, 7]
    assert {(r["aircraft_ref_id"], r["callsign"]) for r in table["live_status"]} == {(2, "TIE"), (77, "LOST")}
    assert {(r["session_uuid"], r["aircraft_ref_id"]) for r in table["flight_sessions"]} == {
        ("u1", 2), ("u2", 2), ("u3", 2), ("u4", None), ("u5", 77)}
    assert Q.repair_duplicate_aircraft(spark, out).isEmpty()


def test_polls_load_in_poll_order_and_once(spark, sf_dir, tmp_path):
    def vector(code, callsign, country):
        return [code, callsign, country, *VECTOR[3:]]

    last = (2, 200, json.dumps({"states": [vector("bb1", "   ", "Late"), vector("cc1", "X" * 21, "Long"), vector(None, "N", "None")]}))
    first = (1, 200, json.dumps({"states": [vector("bb2", "B2", "Two"), vector("bb1", "B1", "First")]}))
    d = _folder_with({"poll_responses": _polls([last, first, last]), **_empty_warehouse(sf_dir)})
    out = str(tmp_path / "out")
    rows = sorted(I.polls_to_live_status(spark, d, out).select(
        "aircraft_ref_id", "transponder_hex", "origin_country", "callsign", "velocity_kmh").collect(), key=lambda r: r[0])
    assert [tuple(r) for r in rows[:1]] == [(1, "bb2", "Two", "B2", 396.0)]
    assert [tuple(r) for r in rows[1:]] == [(2, "bb1", "First", None, 396.0)]
    assert [r["icao24"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["cc1"]
    # Loading the same responses into the loaded tables changes nothing.
    spark.read.parquet(f"{d}/poll_responses.parquet").write.parquet(f"{out}/poll_responses.parquet")
    again = I.polls_to_live_status(spark, out).select(*["aircraft_ref_id", "transponder_hex", "origin_country", "callsign",
                                                        "velocity_kmh"]).collect()
    assert sorted(again, key=lambda r: r[0]) == sorted(rows, key=lambda r: r[0])
