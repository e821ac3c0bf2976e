"""Toxicity: a factorization machine over hashed terms.

Besides a weight per term, each term has a short vector, and the products of the vectors of
terms that occur together add to the score. So an insult can weigh more next to the mention
of a group than the two do alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.bytehash import LOWER, Block, mix, prefix_hashes, span_hashes, text_blocks, word_spans
from airtrail.llm.tables import id_remainder, materialize, read_table

MAX_TRAINING_ROWS = 12_000
HASH_BITS = 20
STEMS = (4, 5, 6)

TERM_BYTES = np.zeros(256, bool)  # digits, letters and everything beyond ASCII
TERM_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Machine(NamedTuple):
    bias: float
    slot: np.ndarray     # by hashed term: its row below, or -1
    weights: np.ndarray  # terms
    factors: np.ndarray  # terms x factors

    def score(self, doc: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        """Probability of label 1 for documents 0 .. n - 1 with distinct (doc, hashed term) pairs."""
        row = self.slot[term]
        doc, row = doc[row >= 0], row[row >= 0]
        total = self.bias + np.bincount(doc, self.weights[row], n)
        for v in self.factors.T:
            total += 0.5 * (np.bincount(doc, v[row], n) ** 2 - np.bincount(doc, v[row] ** 2, n))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def block_terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document number, hashed term) pairs of a block; the terms are its words and,
    so that inflected forms count together, the first 4, 5 and 6 bytes of longer words."""
    starts, ends, first = word_spans(block, TERM_BYTES)
    owner = np.repeat(np.arange(block.rows), np.diff(first)) << HASH_BITS
    sums, pairs = prefix_hashes(block.data, LOWER), []
    for length in (0, *STEMS):
        longer = np.flatnonzero(ends - starts > length)
        a = starts[longer]
        term = span_hashes(sums, a, a + length if length else ends) + np.uint64(length << 56)
        pairs.append(np.unique(owner[longer] + (mix(term) >> np.uint64(64 - HASH_BITS)).astype(np.int64)))
    pair = np.unique(np.concatenate(pairs))
    return pair >> HASH_BITS, pair & ((1 << HASH_BITS) - 1)


def telling_terms(texts: DataFrame) -> np.ndarray:
    """Hashed terms that occur in three texts or more and whose texts differ clearly from the
    others in their labels; texts has the columns label (0 or 1) and text. Spark counts them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, ones = np.zeros((2, (1 << HASH_BITS) + 1), np.int64)  # the last place counts the texts themselves
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                label = batch.column("label").to_numpy()[block.first:block.first + block.rows]
                doc, term = block_terms(block)
                n += np.bincount(term, minlength=len(n))
                ones += np.bincount(term, label[doc], len(n)).astype(np.int64)
                n[-1] += block.rows
                ones[-1] += int(label.sum())
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used]), pa.array(ones[used])], ["term", "n", "ones"])

    counted = materialize(texts.mapInArrow(count, "term bigint, n bigint, ones bigint").groupBy("term").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones")), "terms")
    rows, ones = counted.where(F.col("term") == 1 << HASH_BITS).agg(F.sum("n"), F.sum("ones")).first()
    share = ((ones or 0) + 1) / ((rows or 0) + 2)
    surprise = F.abs(F.col("ones") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    chosen = counted.where((F.col("term") < 1 << HASH_BITS) & (F.col("n") >= 3) & (surprise > 2.5)).select("term")
    return np.sort(chosen.toArrow().column("term").to_numpy())


def fit_machine(chosen: np.ndarray, terms: list[np.ndarray], y: np.ndarray, n_factors: int = 4,
                steps: int = 200, rate: float = 0.05, decay: float = 1e-5, weight_of_ones: float = 4.0) -> Machine:
    """Fit to documents with labels y (0 or 1), each given by the places in chosen of its distinct terms.

    Label 1 weighs more, so that a single telling term is enough. Without rows or with one
    label, the base rate is the score of every document. Only terms that occur are stored, so
    memory grows with their number and not with documents times terms.
    """
    n = len(y)
    share = (y.sum() + 1) / (n + 2)
    slot = np.full(1 << HASH_BITS, -1, np.int64)
    bias = float(np.log(share / (1 - share)))
    sizes = np.array([len(t) for t in terms], np.int64)
    if not n or y.min() == y.max() or not sizes.sum():
        return Machine(bias, slot, np.zeros(0), np.zeros((0, n_factors)))
    slot[chosen] = np.arange(len(chosen))
    term = np.concatenate(terms)
    by_term = np.argsort(term, kind="stable")
    doc_of = np.repeat(np.arange(n), sizes)[by_term]
    docs, doc_starts = np.flatnonzero(sizes), (np.cumsum(sizes) - sizes)[sizes > 0]
    used, term_starts = np.unique(term[by_term], return_index=True)
    random = np.random.default_rng(7)
    state = [np.array([bias]), np.zeros(len(chosen)), random.normal(0, 0.05, (len(chosen), n_factors))]
    mean, square = [np.zeros_like(s) for s in state], [np.zeros_like(s) for s in state]
    importance = np.where(y > 0, weight_of_ones, 1.0) / n
    sums, slopes = np.zeros((n_factors + 1, n), np.float32), np.zeros((n_factors + 1, len(chosen)), np.float32)
    for step in range(1, steps + 1):
        b, w, v = state
        for k, own in enumerate([w - 0.5 * (v ** 2).sum(1), *v.T]):
            sums[k, docs] = np.add.reduceat(own.astype(np.float32)[term], doc_starts)
        total = b + sums[0] + 0.5 * (sums[1:] ** 2).sum(0)
        error = (importance * (1 / (1 + np.exp(-np.clip(total, -30, 30))) - y)).astype(np.float32)
        for k, own in enumerate([error, *(error * sums[1:])]):
            slopes[k, used] = np.add.reduceat(own[doc_of], term_starts)
        gradients = [error.sum(keepdims=True), slopes[0] + decay * w, slopes[1:].T - v * slopes[0][:, None] + decay * v]
        for k, g in enumerate(gradients):
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            state[k] = state[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return Machine(float(state[0][0]), slot, state[1], state[2])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   folds: int = 4, held_out_fold: int = 2, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """All rows and columns of docs with score (probability of label 1), held_out and predicted (0.3 or more).

    The machine learns from at most max_rows labelled documents outside the held-out fold,
    chosen by a hash of the id. Every term that tells the labels apart gets a weight; the
    driver holds those terms of the sample only, however long its texts. Null labels and ids are not learned from. Null and empty texts
    have no terms and get the bias as their score; without labels every score is 0.5. Repeated
    rows are scored alike. Columns of docs that share a name with the new ones are replaced.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
             .where(id_remainder(F.col("id"), folds) != held_out_fold).orderBy(F.xxhash64("id"), "id", "label").limit(max_rows))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id")
    texts = materialize(texts.select(F.col("label").cast("double").alias("label"), "text"), "training_texts")
    chosen = telling_terms(texts)

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                doc, term = block_terms(block)
                place = np.searchsorted(chosen, term)
                hit = np.append(chosen, -1)[place] == term
                doc, place = doc[hit], place[hit].astype(np.int32)
                at = np.searchsorted(doc, np.arange(block.rows + 1))
                terms = [place[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(block.first, block.rows), pa.array(terms, pa.binary())], ["label", "terms"])

    sample = texts.mapInArrow(terms_of, "label double, terms binary").toArrow()
    machine = fit_machine(chosen, [np.frombuffer(t, np.int32) for t in sample.column("terms").to_pylist()], sample.column("label").to_numpy())
    del sample

    @F.arrow_udf("double")
    def toxicity(text: pa.Array) -> pa.Array:
        scores = [machine.score(*block_terms(block), block.rows) for block in text_blocks(text)]
        return pa.array(np.concatenate([*scores, np.zeros(0)]))

    return (docs.withColumn("score", toxicity(text_col))
            .withColumn("held_out", id_remainder(F.col(id_col), folds) == held_out_fold)
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document of the corpus."""
    return score_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")).select(
        "doc_id", "held_out", "score", "predicted")
