"""Helpers that land a table as several files, in arrival order, for stream tests."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq


def land_in_files(table_path: str, n_files: int, order_by: str = "timestamp",
                  folder: str | None = None, sizes: list[int] | None = None) -> tuple[str, list[str]]:
    """Write the rows of a Parquet table into n_files files cut by `order_by`; file
    modification times rise with the cut so a file stream takes them in order."""
    table = pq.read_table(table_path)
    keys = [(order_by, "ascending")] + [(k, "ascending") for k in ("partition", "offset")
                                        if k in table.column_names and k != order_by]
    table = table.take(pc.sort_indices(table, sort_keys=keys))
    out = folder or tempfile.mkdtemp(prefix="landed-")
    n = table.num_rows
    paths = []
    bounds = [n * i // n_files for i in range(n_files + 1)]
    if sizes is not None:
        bounds = [sum(sizes[:i]) for i in range(len(sizes) + 1)]
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        path = os.path.join(out, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))
        paths.append(path)
    return out, paths


def messages_table(rows: list[dict], path: str) -> None:
    """Write hand-made topic messages (key, value, topic, partition, offset, timestamp)."""
    import pyarrow as pa
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC"))])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
