"""Near-duplicate groups: banded minimum hashes, sequential Bayesian pruning, exact confirmation.

Documents are sets of distinct five-word shingles; two of them are linked when their
Jaccard similarity is at least the threshold. The operator groups linked documents:

1. Each text gets a signature of minimum hashes. Texts with the same shingle set (copies)
   become one node at once, so copies are never compared or expanded into pairs.
2. Bands of the signature are hashed into buckets. Similar nodes meet in at least one
   bucket, except for a chance of about (1 - threshold^rows)^bands, 2 in 100,000 here.
3. In a bucket every node is compared with one centre, not with all others. Signatures are
   read batch by batch; a pair is dropped as soon as the posterior probability that it
   reaches the threshold falls below miss_probability. Survivors are confirmed on their
   full shingle sets, and confirmed links merge nodes into components.
4. Buckets whose nodes already share a component are finished. Later rounds take other
   centres; after star_rounds, all pairs between different components of an open bucket
   are compared. In a crowded bucket, of many nodes that resemble each other but are not linked,
   the pairs come from an exact join instead: similar sets share one of their rarest shingles,
   early enough for the rest to reach the threshold. Sets are joined by size class, since the
   two sizes tell how early that is; what many unlinked texts have in common comes too late in
   all of them to be joined on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.bytehash import text_blocks
from airtrail.llm.components import connected_components
from airtrail.llm.shingles import min_hashes, set_digests, shingle_sets
from airtrail.llm.tables import materialize, read_table

ROWS, BANDS = 5, 40
BATCH = 25  # signature values read between two pruning decisions
CROWDED = 4  # pairs per node above which an open bucket is joined on rare shingles
CLASS_RATIO = 1.05  # growth of set sizes from one size class to the next


def permutations(n: int = ROWS * BANDS) -> np.ndarray:
    return np.random.default_rng(20240229).integers(0, 1 << 32, n, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def required_matches(threshold: float, miss_probability: float, n: int = ROWS * BANDS, batch: int = BATCH) -> np.ndarray:
    """Fewest matching values after each batch at which the pair stays in play.

    With m of k values equal, the similarity has a Beta(m + 1, k - m + 1) posterior; the
    pair is dropped when less than miss_probability of it lies at or above the threshold.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for k in range(batch, n + 1, batch):
        for m in range(k + 1):
            log_density = m * np.log(s) + (k - m) * np.log1p(-s)
            density = np.exp(log_density - log_density.max())
            if density[s >= threshold].sum() >= miss_probability * density.sum():
                break
        out.append(m)
    return np.array(out)


def surviving_pairs(pairs: DataFrame, threshold: float, miss_probability: float) -> DataFrame:
    """Pairs (a, b, sig_a, sig_b) that no batch of signature values rules out, as (a, b, matches)."""
    needed = required_matches(threshold, miss_probability)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, ROWS * BANDS)
                           for c in ("sig_a", "sig_b"))
            alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
            for k, least in enumerate(needed):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").take(pa.array(alive)), batch.column("b").take(pa.array(alive)),
                 pa.array(matches[alive])], ["a", "b", "matches"])

    return pairs.select("a", "b", "sig_a", "sig_b").mapInArrow(compare, "a bigint, b bigint, matches bigint")


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: row key, id, number of shingles, node (digest of the set) and signature."""
    id_type = docs.schema[id_col].dataType.simpleString()
    values = permutations()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                sets = shingle_sets(block)
                sizes = np.diff(sets.offsets)
                signature = [None] * block.rows
                for i, row in zip(np.flatnonzero(sizes), min_hashes(sets, values)):
                    signature[i] = row.tobytes()
                part = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row_key"), part.column("id"), pa.array(sizes),
                     pa.array(set_digests(sets).view(np.int64), mask=sizes == 0), pa.array(signature, pa.binary())],
                    ["row_key", "id", "n_shingles", "node", "signature"])

    rows = docs.select(F.xxhash64(id_col, text_col).alias("row_key"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(sign, f"row_key bigint, id {id_type}, n_shingles bigint, node bigint, signature binary")


def full_sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Shingle sets (node, shingles) of the wanted rows (row_key), one row per node."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                sets = shingle_sets(block)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_digests(sets).view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(sets.offsets.astype(np.int32)), pa.array(sets.values.view(np.int64)))],
                    ["node", "shingles"])

    rows = docs.select(F.xxhash64(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    return (rows.join(wanted.select("row_key"), "row_key", "left_semi").select("text")
            .mapInArrow(sets_of, "node bigint, shingles array<bigint>").dropDuplicates(["node"]))


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets have 100 * intersection >= percent * union."""
    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            left, right = batch.column("set_a"), batch.column("set_b")
            for i in range(batch.num_rows):
                x, y = left[i].values.to_numpy(), right[i].values.to_numpy()
                common = len(x) + len(y) - len(np.union1d(x, y))
                if 100 * common >= percent * (len(x) + len(y) - common):
                    keep.append(i)
            yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(keep, pa.int64())) for c in ("a", "b")], ["a", "b"])

    return (pairs.select("a", "b")
            .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
            .mapInArrow(overlap, "a bigint, b bigint"))


def _open_buckets(members: DataFrame, found: DataFrame | None) -> DataFrame:
    """Members of the buckets that still hold several components, with each node's component."""
    placed = members.withColumn("component", F.col("node")) if found is None else (
        members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")))
    if found is None:
        return placed
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
             .where("lo <> hi").select("bucket"))
    return placed.join(mixed, "bucket", "left_semi")


def _star_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Each node of a bucket with the bucket's centre, where their components differ."""
    centre = members.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("node", F.lit(turn)).alias("rank"), "node", "component", "size")).alias("centre"))
    return (members.join(centre, "bucket")
            .where("component <> centre.component and least(size, centre.size) * 100 >= percent * greatest(size, centre.size)")
            .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct())


_DIFFERENT = """x.node < y.node AND x.component <> y.component
    AND least(x.size, y.size) * 100 >= x.percent * greatest(x.size, y.size)"""


def _remaining_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of nodes in different components of a bucket that can reach the threshold."""
    parts = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    crowd = (parts.groupBy("bucket").agg(F.sum("n").alias("m"), F.sum(F.col("n") * F.col("n")).alias("within"))
             .select("bucket", (F.col("m") * F.col("m") - F.col("within") > 2 * CROWDED * F.col("m")).alias("crowded")))
    marked = materialize(members.join(crowd, "bucket"), "marked")
    quiet = marked.where("NOT crowded")
    few = quiet.alias("x").join(quiet.alias("y"), F.expr(f"x.bucket = y.bucket AND {_DIFFERENT}"))
    crowded = _rare_shingles(marked.where("crowded").select("node", "component", "size", "percent").distinct(), sets)
    # Up to the first shingle that two sets share they have none in common, so what follows bounds the overlap.
    many = crowded.alias("x").join(crowded.alias("y"), F.expr(f"""x.shingle = y.shingle AND x.own = y.other AND x.other = y.own AND {_DIFFERENT}
        AND (100 + x.percent) * least(x.size - x.place, y.size - y.place) >= x.percent * (x.size + y.size)"""))
    pair = (F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    return few.select(*pair).unionByName(many.select(*pair)).distinct()


def _size_class(size: str) -> str:
    return f"cast(floor(ln({size}) / ln({CLASS_RATIO}D) + 1e-9D) AS int)"


def _rare_shingles(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Each node's rarest shingles with their places, per size class of a possible partner.

    Sets of sizes s and t reach the threshold only with p * (s + t) / (100 + p) shingles in common,
    so one of them is among the first s + 1 less that many. Shingles that no other node has are left out.
    """
    own = materialize(nodes.join(sets, "node").withColumn("shingle", F.explode("shingles")).drop("shingles"), "crowded")
    counts = own.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    keys = ["node", "component", "size", "percent"]
    ranked = own.join(counts, "shingle").groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("ranked"))
    classes = F.expr(f"sequence({_size_class('ceil(size * percent / 100)')}, {_size_class('size * 100 / percent')})")
    smallest = f"greatest(pow({CLASS_RATIO}D, other), size * percent / 100D)"
    common = f"ceil(percent * (size + {smallest}) / (100 + percent) - 1e-6D)"
    early = F.expr(f"""filter(transform(slice(ranked, 1, cast(greatest(size - {common} + 1, 1) AS int)),
        (s, i) -> struct(i AS place, s.shingle AS shingle, s.n AS n)), s -> s.n > 1)""")
    return (ranked.select(*keys, "ranked", F.expr(_size_class("size")).alias("own"), F.explode(classes).alias("other"))
            .select(*keys, "own", "other", F.explode(early).alias("s")).select(*keys, "own", "other", "s.place", "s.shingle"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75,
                    miss_probability: float = 1e-4, star_rounds: int = 3) -> DataFrame:
    """One row per document: id, n_shingles, component_id (smallest id in its group), kept, and
    row_key (xxhash64 of id and text, to find the row again where ids repeat).

    kept marks the document whose id names the group. Null and wordless texts have no
    shingles and are groups of their own; documents of fewer than five words have their
    whole word sequence as one shingle. Repeated rows are copies of each other and share a
    group. A null id never names a group that has another id. Other columns are ignored.
    """
    signed = materialize(signatures(docs, id_col, text_col), "signatures")
    nodes = (signed.where("n_shingles > 0").groupBy("node")
             .agg(F.min("id").alias("first_id"), F.min(F.struct("row_key", "n_shingles", "signature")).alias("r"))
             .select("node", "first_id", "r.*"))
    nodes = materialize(nodes, "nodes")
    width = 2 * ROWS
    every = nodes.select("node", F.col("n_shingles").alias("size"), F.explode(F.array(*[
        F.xxhash64(F.lit(b), F.expr(f"substring(signature, {b * width + 1}, {width})")) for b in range(BANDS)])).alias("bucket"))
    shared = materialize(every.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket"), "shared_buckets")
    members = materialize(every.join(shared, "bucket", "left_semi").withColumn("percent", F.lit(percent)), "buckets")
    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi")
    sets = materialize(full_sets(docs, wanted, id_col, text_col), "shingles")
    signature = nodes.select("node", "signature")

    found = None
    for turn in range(star_rounds + 1):
        pending = _open_buckets(members, found)
        if found is not None:
            pending = materialize(pending, "open")
            if pending.isEmpty():
                break
        pairs = _star_pairs(pending, turn) if turn < star_rounds else _remaining_pairs(pending, sets)
        pairs = (pairs.join(signature.select(F.col("node").alias("a"), F.col("signature").alias("sig_a")), "a")
                 .join(signature.select(F.col("node").alias("b"), F.col("signature").alias("sig_b")), "b"))
        fresh = materialize(confirmed_links(surviving_pairs(pairs, percent / 100, miss_probability), sets, percent), "confirmed")
        if found is None:
            found = connected_components(fresh)
        elif not fresh.isEmpty():  # the groups so far stand for all earlier links
            found = connected_components(fresh.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    groups = nodes.join(found, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("component"))
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(names, "component").select("node", "component_id")
    return (signed.join(named, "node", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"), "row_key")
            .select(id_col, "n_shingles", "component_id", F.col(id_col).eqNullSafe(F.col("component_id")).alias("kept"), "row_key"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the corpus."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
