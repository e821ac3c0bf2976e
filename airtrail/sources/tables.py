"""Parquet tables of a data folder: one `<name>.parquet` per table.

Readers select the declared columns only, so Parquet scans prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtrail import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


SCAN_TASKS = "spark.airtrail.scanTasks"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows to as many tasks as the session setting spark.airtrail.scanTasks says, for
    tables in a few unsplittable files; unset, as by default, the scan is left as it is."""
    tasks = df.sparkSession.conf.get(SCAN_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df


def read_position_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "position_messages", schemas.TOPIC_MESSAGE))


def read_poll_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "poll_responses", schemas.POLL_RESPONSE)


def read_dim_aircrafts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_aircrafts", schemas.DIM_AIRCRAFTS)


def read_live_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "live_status", schemas.LIVE_STATUS)


def read_flight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_sessions", schemas.FLIGHT_SESSIONS)


def read_delete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delete_requests", schemas.DELETE_REQUESTS)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write a Parquet table. By default the path must not exist yet: jobs write into
    fresh folders and never replace what a caller's path already holds."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


WAREHOUSE_TABLES = {
    "dim_aircrafts": schemas.DIM_AIRCRAFTS,
    "live_status": schemas.LIVE_STATUS,
    "flight_sessions": schemas.FLIGHT_SESSIONS,
}


def create_tables(spark: SparkSession, warehouse_dir: str) -> None:
    """Create the three warehouse tables, empty and typed, where they do not exist yet;
    existing tables are left untouched."""
    for name, schema in WAREHOUSE_TABLES.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(table_path(warehouse_dir, name))
