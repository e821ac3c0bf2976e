"""Repeated passages: remove every byte covered by a long string that occurs elsewhere in the corpus.

Texts are compared as UTF-8 bytes, exactly, over the whole corpus, in three steps:

1. Every window of `length` bytes is assigned to the smallest hash of the shorter strings
   inside it, so equal windows meet under the same key wherever they stand. Neighbouring
   windows mostly share their key and travel as one piece of text; pieces whose key occurs
   once are settled without moving any text.
2. Of the other keys each distinct piece is sent once, with its number of copies. A task
   builds a run-length index over blocks of whole keys and reads from it each position's
   longest match, which marks the repeated windows.
3. Marks return to all places where a piece occurs, and the covered bytes are cut out.

A key with more than `crowded` distinct pieces (the edges of a passage that very many
documents share) is dealt out again window by window, so no key gathers unbounded text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtrail.llm.bytehash import Block, prefix_hashes, span_hashes, text_blocks
from airtrail.llm.run_index import longest_matches
from airtrail.llm.tables import materialize, read_table

LENGTH = 200
ANCHOR = 64
INDEX_BYTES = 1 << 20
PIECE = "key bigint, digest bigint, text_key bigint, start int, windows int, copies bigint"


SPANS = T.ArrayType(T.StructType().add("low", T.IntegerType()).add("high", T.IntegerType()))


@F.arrow_udf(SPANS)
def maximal_runs(low: pa.Array, high: pa.Array) -> pa.Array:
    """Union of overlapping or touching byte spans, in order."""
    out = []
    for a, b in zip(low, high):
        a, b = a.values.to_numpy(), b.values.to_numpy()
        by = np.argsort(a, kind="stable")
        a, b = a[by], np.maximum.accumulate(b[by])
        first = np.flatnonzero(np.append(True, a[1:] > b[:-1]))
        last = np.append(first[1:], len(a)) - 1
        out.append([{"low": x, "high": y} for x, y in zip(a[first].tolist(), b[last].tolist())])
    return pa.array(out, pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())])))


@F.arrow_udf(T.BinaryType())
def outside(text: pa.Array, removed: pa.Array) -> pa.Array:
    """The bytes outside the removed spans; null where there is no text."""
    out = []
    for t, spans in zip(text, removed):
        if t.as_py() is None:
            out.append(None)
            continue
        t, at, kept = t.as_py(), 0, []
        for span in spans.as_py():
            kept.append(t[at:span["low"]])
            at = span["high"]
        out.append(b"".join([*kept, t[at:]]))
    return pa.array(out, pa.binary())


@F.arrow_udf(T.StringType())
def whole_characters(rest: pa.Array) -> pa.Array:
    """Bytes as text; what is left of a character that was cut in two is dropped."""
    return pa.array([r.as_py().decode("utf-8", "ignore") for r in rest], pa.string())


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def block_pieces(block: Block, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Pieces of a block's documents: document number, first window, windows, key and digest."""
    size = np.diff(block.offsets)
    docs = np.flatnonzero(size >= length)
    if not len(docs):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = prefix_hashes(block.data)
    at = np.arange(len(block.data) - anchor + 1)
    inner = span_hashes(sums, at, at + anchor)
    keys = _sliding_minimum(inner, length - anchor + 1)
    new = inner[length - anchor:] == keys  # another place of the smallest hash, even of an equal one
    new[1:] |= keys[1:] != keys[:-1]
    new[0] = True
    new[block.offsets[docs]] = True
    past = block.offsets[docs + 1] - length + 1  # the first window that leaves its document
    new[past[past < len(new)]] = True
    starts = np.flatnonzero(new)
    windows = np.diff(np.append(starts, len(keys)))
    doc = np.searchsorted(block.offsets, starts, side="right") - 1
    valid = starts + length <= block.offsets[doc + 1]
    starts, windows, doc = starts[valid], windows[valid], doc[valid]
    digest = span_hashes(sums, starts, starts + windows + length - 1)
    return doc, starts - block.offsets[doc], windows, keys[starts], digest


def pieces(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """Pieces of the texts (text_key, text); with anchor = length every window is its own piece."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                doc, start, windows, key, digest = block_pieces(block, length, anchor)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(digest.view(np.int64)),
                     batch.column("text_key").take(pa.array(doc + block.first)),
                     pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(np.ones(len(doc), np.int64))],
                    ["key", "digest", "text_key", "start", "windows", "copies"])

    return texts.select("text_key", "text").mapInArrow(cut, PIECE)


def repeated_pieces(found: DataFrame) -> DataFrame:
    """The pieces whose key occurs more than once. The keys are stored first: joined with a
    table, the rows of a very frequent key can be split over several tasks."""
    repeated = materialize(found.groupBy("key").agg(F.sum("copies").alias("n")).where("n > 1").select("key"), "repeated_keys")
    return found.join(repeated, "key", "left_semi")


def marked_windows(segments: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows (key, digest, low, high) within the distinct segments of each key.

    segments: key, digest, copies, segment; a segment that occurs more than once is repeated
    as a whole.
    """
    def index(rows: list[tuple]) -> pa.RecordBatch:
        text = np.frombuffer(b"".join(r[3] + b"\xff" for r in rows), np.uint8)  # 255 is in no UTF-8 text
        sizes = np.array([len(r[3]) + 1 for r in rows])
        first = np.cumsum(sizes) - sizes
        own = np.repeat(np.arange(len(rows)), sizes)
        several = np.array([r[2] > 1 for r in rows])
        hit = (longest_matches(text) >= length) | several[own]
        hit &= np.arange(len(text)) - first[own] + length < sizes[own]
        edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
        low, high = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        row = own[low]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array([r[0] for r in rows], np.int64)[row]), pa.array(np.array([r[1] for r in rows], np.int64)[row]),
             pa.array((low - first[row]).astype(np.int32)), pa.array((high - first[row]).astype(np.int32))],
            ["key", "digest", "low", "high"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "digest", "copies", "segment"))):
                if held > INDEX_BYTES and row[0] != rows[-1][0]:
                    yield index(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[3])
        if rows:
            yield index(rows)

    return (segments.select("key", "digest", "copies", "segment").repartition("key").sortWithinPartitions("key")
            .mapInArrow(build, "key bigint, digest bigint, low int, high int"))


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", length: int = LENGTH,
                             anchor: int = ANCHOR, crowded: int = 4096) -> DataFrame:
    """All rows and columns of docs, with n_bytes, removed (array of byte spans) and rest (bytes left).

    A byte is removed if a string of `length` bytes around it starts at any other place of
    the corpus too, in the same text or another; both places lose it. Null texts count as
    empty; texts shorter than `length` never lose anything; repeated rows are copies of each
    other. Columns of docs that share a name with the three new ones are replaced.
    """
    keyed = docs.drop("n_bytes", "removed", "rest").withColumn("_text_key", F.xxhash64(text_col))
    texts = keyed.where(F.octet_length(text_col) >= length).select(F.col("_text_key").alias("text_key"), F.col(text_col).alias("text"))
    once = texts.dropDuplicates(["text_key"])  # copies are dropped before texts travel
    found = materialize(repeated_pieces(pieces(texts, length, anchor)), "pieces")
    distinct = found.groupBy("key", "digest").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("text_key", "start", "windows")).alias("at"))
    crowds = materialize(distinct.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowded).select("key"), "crowds")
    if not crowds.isEmpty():
        # Equal texts are dealt out once, with their number: a window that only they hold is repeated too.
        packed = found.join(crowds, "key", "left_semi").groupBy("text_key", "start", "windows").agg(F.sum("copies").alias("copies"))
        parts = (packed.join(once, "text_key")
                 .select("text_key", F.col("start").alias("shift"), "copies",
                         F.expr(f"substring(cast(text AS binary), start + 1, windows + {length - 1})").alias("text")))
        found = materialize(found.join(crowds, "key", "left_anti")
                            .unionByName(repeated_pieces(_single_windows(parts, length))), "pieces")
        distinct = found.groupBy("key", "digest").agg(
            F.sum("copies").alias("copies"), F.min(F.struct("text_key", "start", "windows")).alias("at"))

    wanted = distinct.select("key", "digest", "copies", "at.*").groupBy("text_key").agg(
        F.collect_list(F.struct("key", "digest", "copies", "start", "windows")).alias("pieces"))
    segments = (once.join(wanted, "text_key").select("text_key", F.col("text").cast("binary").alias("text"), "pieces")
                .select(F.expr(f"""inline(transform(pieces, p -> struct(p.key AS key, p.digest AS digest, p.copies AS copies,
                                   substring(text, p.start + 1, p.windows + {length - 1}) AS segment)))""")))
    marks = materialize(marked_windows(segments, length).distinct(), "marks")
    spans = (found.select("key", "digest", "text_key", "start").distinct().join(marks, ["key", "digest"])
             .groupBy("text_key").agg(F.collect_list(F.col("start") + F.col("low")).alias("low"),
                                      F.collect_list(F.col("start") + F.col("high") + length - 1).alias("high")))
    cut = spans.select(F.col("text_key").alias("_text_key"), maximal_runs("low", "high").alias("removed"))
    text = F.col(text_col).cast("binary")
    hit = F.col("removed").isNotNull()
    return (keyed.join(cut, "_text_key", "left").drop("_text_key")
            .withColumn("n_bytes", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint"))
            .withColumn("rest", F.when(hit, outside(F.when(hit, text), "removed")).otherwise(F.coalesce(text, F.lit(b""))))
            .withColumn("removed", F.coalesce("removed", F.array().cast(SPANS))))


def _single_windows(parts: DataFrame, length: int) -> DataFrame:
    """Every window of the parts (text_key, shift, copies, text) as a piece of its own."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                doc, start, windows, key, _ = block_pieces(block, length, length)
                row = pa.array(doc + block.first)
                shift = batch.column("shift").take(row).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(key.view(np.int64)), batch.column("text_key").take(row),
                     pa.array((start + shift).astype(np.int32)), pa.array(windows.astype(np.int32)), batch.column("copies").take(row)],
                    ["key", "digest", "text_key", "start", "windows", "copies"])

    return parts.mapInArrow(cut, PIECE)


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes removed and a digest of what is left, for every document of the corpus."""
    return (remove_repeated_passages(read_table(spark, sf_dir, "documents"))
            .select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("rest")).alias("n_removed"),
                    F.size("removed").cast("bigint").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256")))
