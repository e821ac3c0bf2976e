"""Intermediate tables and row keys shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrail.session import new_work_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write df once into the cluster's shared folder and read it back.

    Later branches reuse the stored rows instead of computing them again, a lost executor
    costs no recomputation beyond the running stage, and the planner sees the true size.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo modulus: the split into training and held-out rows."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus, F.lit(-1))


def broadcast_if_small(df: DataFrame, limit_bytes: int = 32 << 20) -> DataFrame:
    """Mark df for broadcasting if its measured size is below the limit; beyond it the planner
    joins by a shuffle. df should be a stored table, since measuring reads it."""
    used = df.agg(F.sum(F.length(F.to_json(F.struct("*"))) + 32)).first()[0] or 0
    return F.broadcast(df) if used <= limit_bytes else df


def broadcast_parts(df: DataFrame, key: str, limit_bytes: int = 32 << 20) -> list[DataFrame]:
    """df cut by a hash of its key into parts of about limit_bytes, each marked for broadcasting.

    Joining every part with a large table and uniting the results equals one join, without
    moving the large table. df should be a stored table, since measuring reads it.
    """
    used = df.agg(F.sum(F.length(F.to_json(F.struct("*"))) + 32)).first()[0] or 0
    parts = used // limit_bytes + 1
    if parts == 1:
        return [F.broadcast(df)]
    return [F.broadcast(df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i)) for i in range(parts)]
