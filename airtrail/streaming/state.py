"""Versioned job state under one folder, for exactly-once effects of micro-batches.

Every attempt at a micro-batch writes its tables into folders of its own
(`<name>/batch=<id>/attempt=<unique>`) and then a commit record naming that attempt.
Readers take committed attempts only, so a batch that fails half-way leaves nothing
visible, a replayed batch takes effect once, and nothing is ever overwritten or removed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.operators.decode import drop_copies

_COMMITS = "_commits"
_MESSAGE_IDS = "message_ids"


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._attempts: dict[int, str] = {}

    def attempt(self, batch_id: int) -> str:
        """This run's attempt at a batch (a letter first, so it always reads back as text)."""
        return self._attempts.setdefault(batch_id, "a" + uuid.uuid4().hex)

    def ref(self, batch_id: int) -> dict:
        return {"batch": batch_id, "attempt": self.attempt(batch_id)}

    def path(self, batch_id: int, name: str) -> str:
        return f"{self.root}/{name}/batch={batch_id}/attempt={self.attempt(batch_id)}"

    def write(self, batch_id: int, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        path = self.path(batch_id, name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read(self, ref: dict, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}/batch={ref['batch']}/attempt={ref['attempt']}")

    def read_parts(self, name: str, column: str, refs: dict[str, dict], wanted: list | None = None) -> DataFrame | None:
        """A table whose parts were last written by different batches. refs gives the attempt
        behind each value of the partition column; wanted limits the values."""
        values = refs if wanted is None else {str(w) for w in wanted} & set(refs)
        paths = [f"{self.root}/{name}/batch={refs[v]['batch']}/attempt={refs[v]['attempt']}/{column}={v}" for v in values]
        return self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*paths).drop("batch", "attempt") if paths else None

    def commit(self, batch_id: int, info: dict) -> None:
        record = dict(info, attempt=self.attempt(batch_id))
        row = self.spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "info string")
        row.coalesce(1).write.mode("errorifexists").json(
            f"{self.root}/{_COMMITS}/batch={batch_id}/attempt={self.attempt(batch_id)}")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("info string, batch long, attempt string").json(
                f"{self.root}/{_COMMITS}")
        except AnalysisException:
            return None

    def last_committed(self, before: int | None = None) -> tuple[int, dict] | None:
        """Newest committed batch id below `before` (any if None) and its record."""
        commits = self._commits()
        if commits is None:
            return None
        if before is not None:
            commits = commits.where(F.col("batch") < before)
        row = commits.orderBy(F.col("batch").desc(), F.col("attempt")).select("batch", "info").first()
        if row is None:
            return None
        return int(row["batch"]), json.loads(row["info"])

    def committed_rows(self, name: str, before: int | None = None) -> DataFrame | None:
        """Rows of every committed attempt of `name` (with batch and attempt columns)."""
        commits = self._commits()
        if commits is None:
            return None
        try:
            rows = self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None
        done = commits.select("batch", "attempt")
        if before is not None:
            done = done.where(F.col("batch") < before)
            rows = rows.where(F.col("batch") < before)
        # One row per committed batch; a replay's second commit adds nothing new.
        first = done.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return rows.join(first, ["batch", "attempt"], "left_semi")


def new_messages(store: BatchStore, batch_id: int, batch: DataFrame, high_water: dict[str, int]) -> DataFrame:
    """Messages of a micro-batch not yet processed, without copies.

    A message above its topic partition's highest processed offset is new. One at or below it
    may still be: files can land in any order. Such messages are looked up by partition and
    offset among those of earlier batches, limited to the offsets in question; when messages
    arrive in offset order there are none, and nothing is read.
    """
    unique = drop_copies(batch)
    if not high_water:
        return unique
    spark = batch.sparkSession
    marks = spark.createDataFrame([(int(p), int(o)) for p, o in high_water.items()],
                                  "partition int, _high bigint")
    marked = unique.join(F.broadcast(marks), "partition", "left")
    above = F.col("_high").isNull() | (F.col("offset") > F.col("_high"))
    low, high = marked.where(~above).agg(F.min("offset"), F.max("offset")).first()
    done = store.committed_rows(_MESSAGE_IDS, before=batch_id) if low is not None else None
    if done is None:
        return unique
    seen = done.where(F.col("offset").between(low, high)).select("partition", "offset")
    return unique.join(seen, ["partition", "offset"], "left_anti")


def advance(store: BatchStore, batch_id: int, high_water: dict[str, int], messages: DataFrame) -> dict[str, int]:
    """Record the batch's message ids (partition, offset) and return the new highest processed
    offset per topic partition (one row per partition)."""
    store.write(batch_id, _MESSAGE_IDS, messages.select("partition", "offset"))
    out = dict(high_water)
    for row in messages.groupBy("partition").agg(F.max("offset").alias("m")).collect():
        key = str(row["partition"])
        out[key] = max(int(row["m"]), out.get(key, -1))
    return out
