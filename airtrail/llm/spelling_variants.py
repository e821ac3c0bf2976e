"""Spelling variants of the words of a corpus, grouped under the form used most.

Two words are near if one edit turns one into the other: a letter inserted, deleted or
replaced. To find near words without comparing all pairs, letters are first hashed to a few
symbols, which makes the set of all single edits of a word small. Near words stay at most one
edit apart when reduced like this, so joining every word's reduced edits with the reduced
vocabulary finds them all; the original words then decide.

A word's form is its most frequent near word, if that is several times as frequent. Forms are
followed up to the last one, the root.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrail.llm.bytehash import BASE, INVERSE, powers
from airtrail.llm.tables import materialize

WORD = re.compile("[A-Za-zÀ-ÿ]+")
FLUSH = 200_000  # distinct words that a task counts before it sends them on


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences n of every word; A to Z are lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            lower = [w.encode().lower().decode() for w in found]  # bytes.lower changes ASCII letters only
            return pa.RecordBatch.from_arrays([pa.array(lower, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update(WORD.findall(text.as_py() or ""))
                if len(found) > FLUSH:
                    yield counted()
                    found.clear()
        yield counted()

    return docs.select(text_col).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def reduced_edits(word: str, symbols: int) -> tuple[int, np.ndarray]:
    """Hash of the reduced word, and the hashes of all words at most one edit from it.

    The hash is a polynomial over the letters' symbols, so each edit costs one step, however
    long the word."""
    letters = np.frombuffer(word.encode("latin-1"), np.uint8).astype(np.uint64)
    letters = letters * np.uint64(0x9E3779B1) % np.uint64(1 << 32) * np.uint64(symbols) >> np.uint64(32)
    letters += np.uint64(1)
    place, base, inverse = powers(BASE, len(letters) + 1), np.uint64(BASE), np.uint64(INVERSE)
    before = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(letters * place[:-1], out=before[1:])
    whole = before[-1]
    symbol = np.arange(1, symbols + 1, dtype=np.uint64)[:, None]
    deleted = before[:-1] + (whole - before[1:]) * inverse
    replaced = whole + (symbol - letters) * place[:-1]
    inserted = before + symbol * place + (whole - before) * base
    edits = np.unique(np.concatenate([deleted, replaced.ravel(), inserted.ravel()]))
    return int(whole.view(np.int64)), edits.view(np.int64)


def near_words(words: DataFrame, symbols: int) -> DataFrame:
    """Per word with near words: their number n_near, and best, the most frequent one with its count."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                keys, edits = zip(*(reduced_edits(w, symbols) for w in part.column("word").to_pylist()))
                ends = np.cumsum([0, *map(len, edits)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(keys, pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(edits))],
                                                 ["word", "n", "key", "edits"])

    reduced = words.mapInArrow(reduce, "word string, n bigint, key bigint, edits array<bigint>")
    reduced = materialize(reduced.withColumn("id", F.monotonically_increasing_id()), "reduced_words")
    others = reduced.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # The many edits carry the word's number, not the word, which may be very long.
    candidates = reduced.select("id", F.explode("edits").alias("key")).join(others, "key").join(reduced.select("id", "word"), "id")
    return (candidates.where(F.levenshtein("word", "near", 1) == 1).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """The end of each chain word -> form -> form ..., as word and root.

    Every step doubles the length of chain that a row spans, and counts rise along a chain,
    so a few steps reach all ends."""
    spans = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = spans.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(spans.join(onward, "root", "left"), "form_chains")
        spans = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return spans


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5,
                      ratio: int = 5, symbols: int = 8) -> DataFrame:
    """The corpus's words of at least min_length letters and min_count occurrences, with their forms.

    word; n: occurrences; n_near: number of near words; form: the near word of largest n (the
    first in code-point order if several) if that is at least ratio times the word's own, with
    form_n; root: the last form reached from the word, or the word itself.

    Words are runs of the letters A to Z and U+00C0 to U+00FF, in upper or lower case; only A
    to Z are lower-cased. Null and empty texts have none; repeated rows each count; other
    columns of docs are not read. An empty table gives an empty result.
    """
    counted = word_counts(docs, text_col).where((F.length("word") >= min_length) & (F.col("n") >= min_count))
    words = materialize(counted, "word_counts")
    judged = words.join(near_words(words, symbols), "word", "left")
    known = -F.col("best.order") >= ratio * F.col("n")
    judged = materialize(judged.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(known, F.col("best.near")).alias("form"), F.when(known, -F.col("best.order")).alias("form_n")), "word_forms")
    roots = last_forms(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
