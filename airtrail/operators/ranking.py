"""Consecutive numbering of rows in a global order, without a single-task window.

Rows are range-partitioned on the order, sorted within each partition, counted per
partition, and numbered with each partition's running offset. Only the per-partition
counts (one row per shuffle partition) are gathered in one place.

The range boundaries come from a sample taken when the shuffle runs, so the tagged rows
are checkpointed to the shared checkpoint folder: counts and numbers then read the same
partitioning, and a lost executor cannot re-cut it differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtrail.session import default_parallelism, shared_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def number_rows(df: DataFrame, order_cols: list[str], start: int | None = None,
                out_col: str = "row_no", start_col: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add out_col = start, start + 1, ... in order of order_cols (which must be unique).

    Either start (a number) or start_col (a column holding the same value on all rows,
    e.g. from a one-row join) gives the first number.
    """
    spark = df.sparkSession
    n = partitions or default_parallelism(spark)
    tagged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), _POS_BITS))
              .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _POS_BITS)))
    shared_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    base = F.lit(start if start is not None else 0) if start_col is None else F.col(start_col)
    return (numbered.withColumn(out_col, (base + F.col("_offset") + F.col("_pos")).cast("bigint"))
            .drop("_mid", "_part", "_pos", "_offset"))
