"""Sketch-based statistics stay within their stated error of the exact figures."""

import math

from pyspark.sql import functions as F

from airtrail.functions import epoch_day, epoch_hour, instant_day, instant_seconds
from airtrail.plans import reports as R
from airtrail.plans.common import stored


def _exact_rank_ok(values, q, got, tol):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = sum(1 for v in values if v < got) + 1
    hi = sum(1 for v in values if v <= got)
    return got in values and (abs(lo - target) <= tol * n or abs(hi - target) <= tol * n
                              or lo <= target <= hi)


def test_distinct_aircraft_within_five_percent(spark, sf_dir):
    got = {r["day"]: r for r in R.approx_distinct_aircraft_daily(spark, sf_dir).collect()}
    r = stored(spark, sf_dir, ["icao24", "timestamp"]).where(F.col("timestamp").isNotNull())
    exact = r.groupBy(epoch_day(F.col("timestamp")).alias("day")).agg(
        F.countDistinct("icao24").alias("n"), F.count(F.lit(1)).alias("m")).collect()
    assert len(exact) == len(got)
    for e in exact:
        assert abs(got[e["day"]]["n_aircraft"] - e["n"]) <= 0.05 * e["n"]
        assert got[e["day"]]["n_reports"] == e["m"]


def test_lateness_quantile_ranks(spark, sf_dir):
    got = {r["day"]: r for r in R.approx_lateness_quantiles(spark, sf_dir).collect()}
    r = stored(spark, sf_dir, ["arrival", "timestamp"]).where(F.col("timestamp").isNotNull())
    rows = r.select(instant_day(F.col("arrival")).alias("day"),
                    (instant_seconds(F.col("arrival")) - F.col("timestamp")).alias("late")).collect()
    by_day = {}
    for row in rows:
        by_day.setdefault(row["day"], []).append(row["late"])
    assert set(by_day) == set(got)
    for day, values in by_day.items():
        assert got[day]["n_reports"] == len(values)
        for q, col in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")):
            assert _exact_rank_ok(values, q, got[day][col], 0.01)


def test_altitude_quantile_ranks(spark, sf_dir):
    got = {r["hour"]: r for r in R.approx_altitude_quantiles_hourly(spark, sf_dir).collect()}
    r = stored(spark, sf_dir, ["altitude", "timestamp"]).where(
        F.col("timestamp").isNotNull() & F.col("altitude").isNotNull() & ~F.isnan("altitude"))
    rows = r.select(epoch_hour(F.col("timestamp")).alias("hour"), "altitude").collect()
    by_hour = {}
    for row in rows:
        by_hour.setdefault(row["hour"], []).append(row["altitude"])
    assert set(by_hour) == set(got)
    for hour, values in by_hour.items():
        for q, col in ((0.1, "p10_altitude"), (0.5, "p50_altitude"), (0.9, "p90_altitude")):
            assert _exact_rank_ok(values, q, got[hour][col], 0.01)
