"""Quality classifier: boosted trees over statistics of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.boosted_trees import fit_trees
from airtrail.llm.bytehash import NOT_SPACE, Block, prefix_hashes, span_hashes, text_blocks, word_spans
from airtrail.llm.tables import id_remainder, materialize, read_table

MAX_TRAINING_ROWS = 20_000

#: Kinds of bytes whose share in the text is a feature.
BYTE_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:", b"!?", b"#*$%&|<>@=+",
              b"\n", b" \t", bytes(range(128, 256)))


def document_features(block: Block) -> np.ndarray:
    """Statistics of a block's documents, one row each; texts without words have zeros."""
    starts, ends, first = word_spans(block, NOT_SPACE)
    size = np.diff(block.offsets)
    words = np.diff(first)
    out = [np.log1p(words)]
    for kind in BYTE_KINDS:
        is_kind = np.zeros(256, np.int64)
        is_kind[list(kind)] = 1
        total = np.concatenate([[0], np.cumsum(is_kind[block.data])])
        out.append((total[block.offsets[1:]] - total[block.offsets[:-1]]) / np.maximum(size, 1))
    length = np.concatenate([[0], np.cumsum(ends - starts)])
    out.append((length[first[1:]] - length[first[:-1]]) / np.maximum(words, 1))
    hashes = span_hashes(prefix_hashes(block.data), starts, ends)
    same = np.concatenate([[0, 0], np.cumsum(hashes[1:] == hashes[:-1])])[:len(hashes) + 1]
    out.append((same[first[1:]] - same[first[:-1]]) / np.maximum(words, 1))
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])])
    out.append(distinct / np.maximum(words, 1))
    pairs = hashes[:-1] * np.uint64(3) + hashes[1:]
    distinct = np.array([len(np.unique(pairs[a:b - 1])) if b - a > 1 else 0 for a, b in zip(first[:-1], first[1:])])
    out.append(distinct / np.maximum(words - 1, 1))
    return np.stack(out, axis=1).astype(np.float64)


def feature_table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rows = document_features(block)
                at = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(block.first, block.rows),
                                                  pa.ListArray.from_arrays(pa.array(at), pa.array(rows.ravel()))], ["id", "features"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(describe, f"id {kind}, features array<double>")


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  folds: int = 5, held_out_fold: int = 0, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """id, held_out, score (probability of label 1) and predicted (score of 0.3 or more) of every document.

    The trees learn from at most max_rows labelled documents outside the held-out fold, chosen
    by a hash of the id. Null labels and ids are not learned from. Null and empty texts get a
    score too; without labels every score is 0.5. Repeated rows are scored alike.
    """
    table = materialize(feature_table(docs, id_col, text_col), "features")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    sample = (known.where(id_remainder(F.col("id"), folds) != held_out_fold).join(table, "id")
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_rows).select("label", "features").collect())
    width = len(BYTE_KINDS) + 5
    trees = fit_trees(np.array([r["features"] for r in sample]).reshape(-1, width), np.array([r["label"] for r in sample], float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy().reshape(-1, width)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(trees.predict(rows))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return table.mapInArrow(score, f"id {kind}, score double").select(
        F.col("id").alias(id_col), (id_remainder(F.col("id"), folds) == held_out_fold).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document of the corpus."""
    return score_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
