"""Data-quality and delete jobs over the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtrail.operators import quality as Q
from airtrail.operators import repair as R
from airtrail.session import new_work_dir
from airtrail.sources import (
    read_delete_requests, read_dim_aircrafts, read_flight_sessions, read_live_status,
)
from airtrail.sources.tables import table_path, write_table


def _tables(spark: SparkSession, data_dir: str):
    return (read_dim_aircrafts(spark, data_dir), read_live_status(spark, data_dir),
            read_flight_sessions(spark, data_dir))


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values breaking the declared length and not-null rules."""
    return Q.column_violations(*_tables(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or missing primary keys and repeated transponder codes."""
    return Q.key_violations(*_tables(spark, data_dir))


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rows and sessions referring to an aircraft missing from the dimension."""
    return Q.orphans(*_tables(spark, data_dir))


def restrict_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete requests refused because the aircraft still has flight history."""
    dim, _, sessions = _tables(spark, data_dir)
    return Q.refused_deletes(read_delete_requests(spark, data_dir), dim, sessions)


def delete_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of every delete request."""
    dim, _, sessions = _tables(spark, data_dir)
    return Q.request_outcomes(read_delete_requests(spark, data_dir), dim, sessions)


def cascade_delete(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Carry out the delete requests: write the dimension and the live status without the
    removed rows, and return one row per removed row."""
    dim, live, sessions = _tables(spark, data_dir)
    out = out_dir or new_work_dir(spark, "deleted")
    dim_left, live_left, removed = Q.cascade_delete(read_delete_requests(spark, data_dir), dim, live, sessions)
    write_table(removed, f"{out}/removed")
    write_table(dim_left, f"{out}/dim_aircrafts")
    write_table(live_left, f"{out}/live_status")
    return spark.read.parquet(f"{out}/removed")


def repair_duplicate_aircraft(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give every transponder code one aircraft and return one row per removed id.

    The repaired dimension, live status and flight history are written to a new data folder, and
    `repaired`, the returned rows, last: the folder counts only once that table is complete, so all
    three tables change or none. The input tables stay as they are.
    """
    dim, live, sessions = _tables(spark, data_dir)
    out = out_dir or new_work_dir(spark, "repaired")
    write_table(R.repeated_ids(dim), f"{out}/repeated_ids")
    ids = spark.read.parquet(f"{out}/repeated_ids")
    write_table(R.one_row_per_code(dim), table_path(out, "dim_aircrafts"))
    write_table(R.redirect_live(live, ids), table_path(out, "live_status"))
    write_table(R.redirect_sessions(sessions, ids), table_path(out, "flight_sessions"))
    write_table(R.removed_aircraft(ids, live, sessions), f"{out}/repaired")
    return spark.read.parquet(f"{out}/repaired")
