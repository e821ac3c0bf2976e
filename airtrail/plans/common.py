"""Shared inputs of the jobs over the position topic."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.operators.decode import MESSAGE_ID, decode_messages, drop_copies, stored_reports
from airtrail.sources import read_position_messages


def decoded(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Decoded reports (all columns), one per distinct message unless distinct is False.

    Copies are removed after decoding, so the shuffle carries typed columns rather than
    raw payload bytes; callers that need fewer columns should use `distinct_decoded`."""
    d = decode_messages(read_position_messages(spark, data_dir))
    return drop_copies(d) if distinct else d


def distinct_decoded(decoded_rows: DataFrame, columns: list[str]) -> DataFrame:
    """Project decoded rows to the needed columns, then drop copies of a message."""
    return drop_copies(decoded_rows.select(*dict.fromkeys([*MESSAGE_ID, *columns])))


def stored(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
           distinct: bool = True) -> DataFrame:
    """Stored reports. With distinct, copies of a message are removed after projecting
    to the needed columns, so the de-duplicating shuffle stays narrow. First/last-arrival
    jobs pass distinct=False: a copy has its original's arrival position and values."""
    reports = stored_reports(decode_messages(read_position_messages(spark, data_dir)))
    if columns is not None:
        reports = reports.select(*dict.fromkeys([*MESSAGE_ID, *columns]))
    return drop_copies(reports) if distinct else reports


def default_batch_time(spark: SparkSession, data_dir: str) -> _dt.datetime:
    """Default load stamp: the newest broker time of the landed messages (UTC wall clock),
    so that rerunning a load over the same messages reproduces its table."""
    newest = read_position_messages(spark, data_dir).agg(
        F.max("timestamp").cast("timestamp_ntz")).first()[0]
    return newest or _dt.datetime(1970, 1, 1)
