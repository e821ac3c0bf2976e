"""Constraint checks of the warehouse tables and the delete rules between them.

Parquet has no keys, so the declared keys, lengths and foreign keys become queries
that return the violating rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrail import schemas
from airtrail.functions import sql_length


def _violations(df: DataFrame, table: str, row_key: Column, column: str, rule: str,
                broken: Column) -> DataFrame:
    return df.where(broken).select(F.lit(table).alias("table_name"), row_key.cast("string").alias("row_key"),
                                   F.lit(column).alias("column_name"), F.lit(rule).alias("rule"))


def column_violations(dim: DataFrame, live: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per broken length or not-null rule; NULL text never breaks a length."""
    def over(c: str, n: int) -> Column:
        return F.coalesce(sql_length(F.col(c)) > n, F.lit(False))

    parts = [
        _violations(dim, "dim_aircrafts", F.col("aircraft_id"), "transponder_hex", "too_long",
                    over("transponder_hex", schemas.MAX_TRANSPONDER_HEX)),
        _violations(dim, "dim_aircrafts", F.col("aircraft_id"), "origin_country", "too_long",
                    over("origin_country", schemas.MAX_ORIGIN_COUNTRY)),
        _violations(live, "live_status", F.col("aircraft_ref_id"), "callsign", "too_long",
                    over("callsign", schemas.MAX_CALLSIGN)),
        _violations(sessions, "flight_sessions", F.col("session_uuid"), "callsign", "too_long",
                    over("callsign", schemas.MAX_CALLSIGN)),
        _violations(sessions, "flight_sessions", F.col("session_uuid"), "aircraft_ref_id", "null",
                    F.col("aircraft_ref_id").isNull()),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _repeats(df: DataFrame, table: str, column: str, report_nulls: bool) -> DataFrame:
    counted = df.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    keep = (F.col("n_rows") > 1) & F.col(column).isNotNull()
    if report_nulls:
        keep = keep | F.col(column).isNull()
    return counted.where(keep).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                      F.col(column).cast("string").alias("value"), "n_rows")


def key_violations(dim: DataFrame, live: DataFrame, sessions: DataFrame) -> DataFrame:
    """Repeated primary keys and codes, and NULL primary keys (value NULL, n_rows their count)."""
    return (_repeats(dim, "dim_aircrafts", "aircraft_id", True)
            .unionByName(_repeats(dim, "dim_aircrafts", "transponder_hex", False))
            .unionByName(_repeats(live, "live_status", "aircraft_ref_id", True))
            .unionByName(_repeats(sessions, "flight_sessions", "session_uuid", True)))


def orphans(dim: DataFrame, live: DataFrame, sessions: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL aircraft_ref_id matches no dimension id."""
    ids = dim.select(F.col("aircraft_id").alias("aircraft_ref_id")).where(F.col("aircraft_ref_id").isNotNull())
    lo = live.where(F.col("aircraft_ref_id").isNotNull()).join(ids, "aircraft_ref_id", "left_anti")
    so = sessions.where(F.col("aircraft_ref_id").isNotNull()).join(ids, "aircraft_ref_id", "left_anti")
    return (lo.select(F.lit("live_status").alias("table_name"),
                      F.col("aircraft_ref_id").cast("string").alias("row_key"), "aircraft_ref_id")
            .unionByName(so.select(F.lit("flight_sessions").alias("table_name"),
                                   F.col("session_uuid").alias("row_key"), "aircraft_ref_id")))


def requested_ids(requests: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct requested ids that exist in the dimension, with their request counts."""
    per_id = (requests.where(F.col("aircraft_id").isNotNull())
              .groupBy("aircraft_id").agg(F.count(F.lit(1)).alias("n_requests")))
    return per_id.join(dim.select("aircraft_id").distinct(), "aircraft_id", "left_semi")


def refused_deletes(requests: DataFrame, dim: DataFrame, sessions: DataFrame) -> DataFrame:
    """Requested ids that still have flight history, with session and request counts."""
    per_session = (sessions.where(F.col("aircraft_ref_id").isNotNull())
                   .groupBy(F.col("aircraft_ref_id").alias("aircraft_id"))
                   .agg(F.count(F.lit(1)).alias("n_sessions")))
    return requested_ids(requests, dim).join(per_session, "aircraft_id").select(
        "aircraft_id", "n_sessions", "n_requests")


def deletable_ids(requests: DataFrame, dim: DataFrame, sessions: DataFrame) -> DataFrame:
    """Requested ids that will be deleted: in the dimension and without sessions."""
    with_history = sessions.select(F.col("aircraft_ref_id").alias("aircraft_id")).where(
        F.col("aircraft_id").isNotNull())
    return requested_ids(requests, dim).join(with_history, "aircraft_id", "left_anti").select("aircraft_id")


def cascade_delete(requests: DataFrame, dim: DataFrame, live: DataFrame,
                   sessions: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Carry out the allowed deletes: (remaining dimension, remaining live rows, removed rows)."""
    ids = deletable_ids(requests, dim, sessions)
    live_ids = ids.select(F.col("aircraft_id").alias("aircraft_ref_id"))
    dim_left = dim.join(ids, "aircraft_id", "left_anti")
    live_left = live.join(live_ids, "aircraft_ref_id", "left_anti")
    removed = (dim.join(ids, "aircraft_id", "left_semi")
               .select(F.lit("dim_aircrafts").alias("table_name"), "aircraft_id")
               .unionByName(live.join(live_ids, "aircraft_ref_id", "left_semi")
                            .select(F.lit("live_status").alias("table_name"),
                                    F.col("aircraft_ref_id").alias("aircraft_id"))))
    return dim_left, live_left, removed


def request_outcomes(requests: DataFrame, dim: DataFrame, sessions: DataFrame) -> DataFrame:
    """Outcome of every request: no_id, unknown, refused, deleted (first request) or repeat."""
    known = dim.select("aircraft_id").distinct().withColumn("_known", F.lit(True))
    refused = refused_deletes(requests, dim, sessions).select("aircraft_id").withColumn("_refused", F.lit(True))
    first = (requests.where(F.col("aircraft_id").isNotNull())
             .groupBy("aircraft_id").agg(F.min("request_id").alias("_first")))
    r = (requests.join(known, "aircraft_id", "left").join(refused, "aircraft_id", "left")
         .join(first, "aircraft_id", "left"))
    outcome = (F.when(F.col("aircraft_id").isNull(), "no_id")
               .when(F.col("_known").isNull(), "unknown")
               .when(F.col("_refused").isNotNull(), "refused")
               .when(F.col("request_id") == F.col("_first"), "deleted")
               .otherwise("repeat"))
    return r.select("request_id", "aircraft_id", outcome.alias("outcome"))
