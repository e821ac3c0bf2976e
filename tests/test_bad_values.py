"""Invalid JSON, impossible times and repeated merges, on small rows made up for the tests."""

import datetime as dt
import json
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from airtrail.operators.decode import decode_messages
from airtrail.plans import ingest as I
from airtrail.schemas import TOPIC_MESSAGE

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
GOOD = {"icao24": "ab{}12", "latitude": 46.5, "longitude": 7.5, "timestamp": 1_777_852_800}


def test_payloads_must_be_one_json_object(spark):
    good = json.dumps(GOOD)
    texts = [good, f" {good}\n", good.replace("46.5", "NaN"), good.replace('"', "'"), f"{good} tail", f"{good}{good}", f"{good}]", f"[{good}]"]
    rows = [(None, bytearray(t.encode()), "positions_raw", 0, i, T0) for i, t in enumerate(texts)]
    got = decode_messages(spark.createDataFrame(rows, TOPIC_MESSAGE)).orderBy("offset").collect()
    assert [r["parsable"] for r in got] == [True, True, True, False, False, False, False, False]
    assert got[0]["icao24"] == "ab{}12" and all(r["icao24"] is None for r in got[3:])


def _polls(bodies):
    folder = tempfile.mkdtemp(prefix="polls-")
    rows = [{"poll_id": i, "polled_at": T0 + dt.timedelta(minutes=3 * i), "status_code": s, "body": b} for i, (s, b) in enumerate(bodies)]
    schema = pa.schema([("poll_id", pa.int64()), ("polled_at", pa.timestamp("us", tz="UTC")), ("status_code", pa.int32()), ("body", pa.string())])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/poll_responses.parquet")
    return folder


def test_poll_outcomes_and_outages(spark):
    folder = _polls([(200, "{}"), (200, '{"states": 5}'), (200, '{"states": {"a": 1}}'), (429, "{}"), (200, '{"states": null}'),
                     (200, '{"states": []}'), (200, '{"states": []} tail'), (200, "{'states': []}")])
    day = I.poll_health_daily(spark, folder).first()
    assert (day["n_empty"], day["n_bad_body"], day["n_ok"]) == (3, 4, 0)
    assert {r["reason"] for r in I.reject_bad_vectors(spark, folder).where("poll_id IN (1, 2)").collect()} == {"no_states"}
    outages = I.api_outages(spark, folder).orderBy("first_poll_id").collect()
    assert [(r["first_poll_id"], r["n_polls"], r["n_rate_limited"], r["recovered_at"] is None) for r in outages] == [(1, 3, 1, False), (6, 2, 0, True)]
