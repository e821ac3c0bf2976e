"""Alignment of two tokenizers over a whole corpus.

Both tokenizers cut the same bytes, so their tokens can be matched by byte range: wherever
both end a token a group closes, and two tokens are linked if their ranges overlap. How often
an id of one tokenizer meets an id of the other over the whole corpus tells which ids stand
for each other, as needed to carry embeddings or teacher scores from one vocabulary to the
other.

The first pass encodes each text once and stores the ids. Its distinct id pairs get the
numbers of a minimal perfect hash, so that every task counts its links in a plain vector of
numbers, and the vectors are added up in two steps. The second pass aligns the stored ids
again and reads the pairs' counts by the same numbers, comparing the stored pair.

Pairs are handled in portions of at most max_pairs (plus the partners of one id), each with a
pass of its own over the stored ids, so the broadcast table has a fixed bound however large
the corpus.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.perfect_hash import PerfectHash
from airtrail.llm.tables import materialize, read_table

# How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_TOKENS = 1 << 16
BLOCK_CHARS = 1 << 20
PIECE = 1 << 16  # numbers per stored stretch of a count vector
RESULTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


class Vocabulary(NamedTuple):
    """An encoder and the bytes that each of its ids stands for."""
    encode: Callable[[str], list[int]]
    tokens: list[bytes]


def byte_level(ranks: bytes) -> Vocabulary:
    """A byte-level vocabulary from its list of merge ranks; a space is put before the text."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoder = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
    tokens = [b""] * (max(merges.values()) + 1)
    for token, rank in merges.items():
        tokens[rank] = token
    return Vocabulary(lambda text: encoder.encode_ordinary(" " + text), tokens)


def pieces(model: bytes) -> Vocabulary:
    """A vocabulary of pieces with byte fallback, which puts a space before the text itself."""
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [encoder.id_to_piece(i) for i in range(len(encoder))]
    tokens = [bytes([int(name[3:5], 16)]) if encoder.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    return Vocabulary(encoder.encode, tokens)


class Aligner(NamedTuple):
    """Token lengths of both vocabularies, which is all that aligning needs."""
    lengths_a: np.ndarray
    lengths_b: np.ndarray

    @property
    def types(self) -> tuple[np.dtype, np.dtype]:
        """The smallest number types that hold the ids."""
        return np.min_scalar_type(len(self.lengths_a)), np.min_scalar_type(len(self.lengths_b))

    def blocks(self, batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Rows, ids and token counts of both sides, for some whole documents at a time."""
        a, b = (batch.column(c).to_pylist() for c in ("tokens_a", "tokens_b"))
        type_a, type_b = self.types
        first = size = 0
        for i in range(len(a) + 1):
            if i == len(a) or (size and size + len(a[i]) // type_a.itemsize > BLOCK_TOKENS):
                if i > first:
                    rows = slice(first, i)
                    yield (rows, np.frombuffer(b"".join(a[rows]), type_a).astype(np.int64), np.frombuffer(b"".join(b[rows]), type_b).astype(np.int64),
                           np.array([len(x) // type_a.itemsize for x in a[rows]]), np.array([len(x) // type_b.itemsize for x in b[rows]]))
                first, size = i, 0
            if i < len(a):
                size += len(a[i]) // type_a.itemsize

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token positions of every link on both sides, and whether a group closes there.

        Both sides cover the same bytes, so each stretch between neighbouring token ends, of
        whichever side, lies in exactly one token of each."""
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        twice = np.zeros(len(ends), bool)
        twice[:-1] = ends[1:] == ends[:-1]
        again = np.zeros(len(ends), bool)
        again[1:] = twice[:-1]
        ends, closes = ends[~again], twice[~again]
        return np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends), closes

    def pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Both ids as one number: b * size of A + a."""
        return b * len(self.lengths_a) + a


class Counts:
    """Corpus-wide counts of id pairs by their perfect-hash numbers, and the highest of each B id."""

    def __init__(self, number: PerfectHash, pairs: np.ndarray, counts: np.ndarray, size_a: int, size_b: int):
        self.number, self.pairs, self.counts = number, pairs, counts
        self.best = np.zeros(size_b, np.int64)
        np.maximum.at(self.best, pairs // size_a, counts)

    def of(self, pair: np.ndarray) -> np.ndarray:
        """The pairs' counts, 0 for pairs outside the table."""
        if not len(self.pairs):
            return np.zeros(len(pair), np.int64)
        place = self.number(pair)
        return np.where((place >= 0) & (self.pairs[place] == pair), self.counts[place], 0)


def encode_documents(docs: DataFrame, text_col: str, model_a: bytes, model_b: bytes) -> DataFrame:
    """Columns of docs but the text, with the ids of both tokenizers as packed numbers.

    Null and empty texts, and texts that one of the tokenizers does not reproduce byte by
    byte, have no ids."""
    sources = docs.sparkSession.sparkContext.broadcast((model_a, model_b))
    kept = [c for c in docs.columns if c not in (text_col, "tokens_a", "tokens_b", *RESULTS)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level(sources.value[0]), pieces(sources.value[1])
        types = np.min_scalar_type(len(a.tokens)), np.min_scalar_type(len(b.tokens))
        for batch in batches:
            columns: tuple[list[bytes], list[bytes]] = ([], [])
            first = size = 0
            for row, text in enumerate(batch.column(len(kept)), 1):
                text = text.as_py() or ""
                ids = (a.encode(text), b.encode(text)) if text else ([], [])
                whole = (" " + text).encode()
                if any(b"".join(map(v.tokens.__getitem__, own)) != whole for v, own in zip((a, b), ids)):
                    ids = ([], [])
                for column, own, kind in zip(columns, ids, types):
                    column.append(np.array(own, kind).tobytes())
                size += len(text)
                if size > BLOCK_CHARS or row == batch.num_rows:
                    own = batch.slice(first, row - first).columns[:len(kept)]
                    yield pa.RecordBatch.from_arrays([*own, *(pa.array(c, pa.binary()) for c in columns)], [*kept, "tokens_a", "tokens_b"])
                    columns, first, size = ([], []), row, 0

    schema = docs.select(*kept, F.lit(b"").alias("tokens_a"), F.lit(b"").alias("tokens_b")).schema
    return docs.select(*kept, F.col(text_col).alias("_text")).mapInArrow(encode, schema)


def link_counts(encoded: DataFrame, aligner: Aligner) -> DataFrame:
    """Links of every id pair, counted within each task (a pair may have several rows)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for _, a, b, _, _ in aligner.blocks(batch):
                at_a, at_b, _ = aligner.align(a, b)
                new, n = np.unique(aligner.pairs(a[at_a], b[at_b]), return_counts=True)
                pairs, back = np.unique(np.concatenate([pairs, new]), return_inverse=True)
                counts = np.bincount(back, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
                if len(pairs) > 1 << 22:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                    pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return encoded.select("tokens_a", "tokens_b").mapInArrow(count, "pair bigint, n bigint")


def summed_vector(counts: DataFrame, number: PerfectHash, size: int) -> np.ndarray:
    """The counts of all pairs, indexed by their numbers: one vector per task, added up in two steps."""
    shared = counts.sparkSession.sparkContext.broadcast(number)
    schema = "part int, piece int, counts binary"

    def stretches(vectors: dict[int, np.ndarray], part: int) -> Iterator[pa.RecordBatch]:
        for piece, vector in vectors.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([piece], pa.int32()), pa.array([vector.tobytes()])],
                                             ["part", "piece", "counts"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(vector, shared.value(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        yield from stretches({at: vector[at * PIECE:(at + 1) * PIECE] for at in range(-(-size // PIECE))}, 0)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, own in zip(batch.column("piece").to_pylist(), batch.column("counts")):
                own = np.frombuffer(own.as_buffer(), np.int64)
                sums[piece] = sums[piece] + own if piece in sums else own.copy()
        yield from stretches(sums, 0)

    first = counts.mapInArrow(fill, schema).withColumn("part", F.spark_partition_id() % 64)
    halfway = first.repartition("part").mapInArrow(add, schema)
    total = halfway.repartition("piece").mapInArrow(add, schema).select("piece", "counts").orderBy("piece").toArrow()
    return np.frombuffer(b"".join(total.column("counts").to_pylist()), np.int64)


def portions(pairs: DataFrame, size_a: int, max_pairs: int) -> list[tuple[int, int]]:
    """Ranges of B ids (first, last) that hold at most max_pairs distinct pairs, or a single id."""
    partners = pairs.groupBy(F.floor(F.col("pair") / size_a).alias("b")).count().orderBy("b").collect()
    ranges: list[tuple[int, int]] = []
    held = 0
    for b, n in partners:
        if not ranges or held + n > max_pairs:
            ranges.append((b, b))
            held = 0
        ranges[-1] = (ranges[-1][0], b)
        held += n
    return ranges


def align_tokenizers(docs: DataFrame, ranks_a: str, model_b: str, text_col: str = "text", max_pairs: int = 1 << 22) -> DataFrame:
    """All rows and columns of docs but the text, with the two tokenizations aligned.

    ranks_a names a file of byte-level merge ranks (tokenizer A), model_b one of pieces (B).
    n_a, n_b: tokens; n_groups: shortest stretches that both cut out; n_links: overlapping
    token pairs; n_best: links whose pair is the most frequent one of its B id over the
    corpus, ties included; count_sum: the corpus-wide counts of all links, added up; groups:
    the ids, as in "a1,a2|b1;a3|b2,b3".

    A text that is null or empty, or that a tokenizer does not reproduce, has zeros and empty
    groups. Repeated rows each count. Columns of docs that share a name with a result are
    replaced.
    """
    models = []
    for path in (ranks_a, model_b):
        with open(path, "rb") as file:
            models.append(file.read())
    tokens_a, tokens_b = byte_level(models[0]).tokens, pieces(models[1]).tokens
    aligner = Aligner(np.array([len(t) for t in tokens_a]), np.array([len(t) for t in tokens_b]))
    encoded = materialize(encode_documents(docs, text_col, *models), "token_ids")
    rows = encoded.withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")})
    counts = materialize(link_counts(encoded, aligner), "link_counts")
    pairs = materialize(counts.select("pair").distinct(), "pairs")
    ranges = portions(pairs, len(tokens_a), max_pairs)
    table = Counts(PerfectHash(np.zeros(0)), np.zeros(0, np.int64), np.zeros(0, np.int64), len(tokens_a), len(tokens_b))
    for first, last in ranges:
        within = F.col("pair").between(first * len(tokens_a), (last + 1) * len(tokens_a) - 1)
        keys = pairs.where(within).toArrow().column("pair").to_numpy()
        number = PerfectHash(keys)
        by_number = np.empty(len(keys), np.int64)
        by_number[number(keys)] = keys
        vector = summed_vector(counts.where(within), number, len(keys))
        table = Counts(number, by_number, vector, len(tokens_a), len(tokens_b))
        if last != ranges[-1][1]:
            rows = materialize(look_up(rows, aligner, table), "partial_sums")
    return describe(rows, aligner, table)


def add_sums(part: pa.RecordBatch, table: Counts, pair: np.ndarray, at_b: np.ndarray, link_ends: np.ndarray) -> pa.RecordBatch:
    """Add what the table's pairs contribute to n_best and count_sum of some documents."""
    n = table.of(pair)
    for name, values in (("n_best", (n > 0) & (n == table.best[at_b])), ("count_sum", n)):
        sums = np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[link_ends])
        part = part.set_column(part.schema.get_field_index(name), name, pa.array(sums + part.column(name).to_numpy()))
    return part


def look_up(rows: DataFrame, aligner: Aligner, table: Counts) -> DataFrame:
    """Add one portion's counts and keep the ids for the next."""
    shared = rows.sparkSession.sparkContext.broadcast(table)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for where, a, b, _, n_b in aligner.blocks(batch):
                at_a, at_b, _ = aligner.align(a, b)
                link_ends = np.searchsorted(at_b, np.cumsum([0, *n_b]))
                yield add_sums(batch.slice(where.start, where.stop - where.start), shared.value, aligner.pairs(a[at_a], b[at_b]), b[at_b], link_ends)

    return rows.mapInArrow(add, rows.schema)


def describe(rows: DataFrame, aligner: Aligner, table: Counts) -> DataFrame:
    """Add the last portion's counts, and replace the packed ids by the token, group and link
    numbers and the groups as text."""
    shared = rows.sparkSession.sparkContext.broadcast(table)
    kept = [c for c in rows.columns if c not in ("tokens_a", "tokens_b")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size_a, size_b = len(aligner.lengths_a), len(aligner.lengths_b)
        texts = [f"{i}{mark}" for size, marks in ((size_a, ",|"), (size_b, ",;")) for mark in marks for i in range(size)]
        for batch in batches:
            for where, a, b, n_a, n_b in aligner.blocks(batch):
                at_a, at_b, closes = aligner.align(a, b)
                last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
                last_a[at_a[closes]] = last_b[at_b[closes]] = 1
                # Each group is written as its A tokens, then its B tokens.
                b_before = np.concatenate([[0], at_b[closes] + 1])
                a_through = np.concatenate([at_a[closes] + 1, [len(a)]])
                order = np.empty(len(a) + len(b), np.int64)
                order[np.arange(len(a)) + b_before[np.cumsum(last_a) - last_a]] = a + last_a * size_a
                order[np.arange(len(b)) + a_through[np.cumsum(last_b) - last_b]] = b + 2 * size_a + last_b * size_b
                ends = np.cumsum([0, *(n_a + n_b)])
                groups = ["".join(map(texts.__getitem__, order[i:j].tolist()))[:-1] for i, j in zip(ends[:-1], ends[1:])]
                ends_b = np.cumsum([0, *n_b])
                n_groups = np.diff(np.concatenate([[0], np.cumsum(last_b)])[ends_b])
                link_ends = np.searchsorted(at_b, ends_b)
                part = batch.slice(where.start, where.stop - where.start).select(kept)
                part = add_sums(part, shared.value, aligner.pairs(a[at_a], b[at_b]), b[at_b], link_ends)
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, (n_a, n_b, n_groups, np.diff(link_ends))), pa.array(groups, pa.string())],
                                                 [*kept, "n_a", "n_b", "n_groups", "n_links", "groups"])

    numbers = {c: F.lit(0).cast("bigint") for c in ("n_a", "n_b", "n_groups", "n_links")}
    schema = rows.select(*kept).withColumns({**numbers, "groups": F.lit("")}).schema
    return rows.mapInArrow(write, schema)


def document_token_alignment(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment figures of every document, with a digest of its groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokenizers(read_table(spark, sf_dir, "documents").select("doc_id", "text"),
                               os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
