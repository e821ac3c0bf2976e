"""Allow and block lists of web addresses, looked up without a join.

A rule names a host and the start of a path; it fits the host, its subdomains and every path
that starts like that. For each address the few rules that could fit it are written out, and
the longest one that is listed decides.

Membership in the lists is tested with a cascade of Bloom filters. The first holds the listed
keys. It wrongly accepts some keys of the corpus, and since all keys that the corpus can ask
for are known, those are found and put into a second filter; the listed keys that the second
one accepts go into a third, and so on until none is left. The first filter that rejects a key
tells whether it is listed, without error for any key of the corpus. The cascade takes about
ten bits a listed key, so it is sent to every task while the addresses stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.bytehash import mix
from airtrail.llm.tables import materialize, read_table

BITS, HASHES = 10, 7
NOWHERE = 1 << 30

# (verdict, host, start of path)
DEFAULT_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


class Filter(NamedTuple):
    """A Bloom filter: packed bits and their number."""
    packed: np.ndarray
    size: int

    def accepts(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        at = bit_positions(first, second, self.size)
        return (self.packed[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(0)


class Cascade(NamedTuple):
    levels: list[Filter]

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each key is listed: the filters at odd places hold unlisted keys."""
        listed = np.full(len(first), len(self.levels) % 2 == 1)
        rest = np.arange(len(first))
        for place, level in enumerate(self.levels):
            accepted = level.accepts(first[rest], second[rest])
            listed[rest[~accepted]] = place % 2 == 1
            rest = rest[accepted]
        return listed


def bit_positions(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
    """One row per hash function. The size takes part, so that each level scatters keys anew."""
    a, b = first.astype(np.uint64), second.astype(np.uint64)
    return np.stack([(mix(a + np.uint64(k) * b + np.uint64(size)) % np.uint64(size)).astype(np.int64) for k in range(HASHES)])


def build_filter(keys: DataFrame) -> Filter:
    """A Bloom filter of distinct keys, put together by Spark in stretches of 4 kB."""
    size = max(64, keys.count() * BITS)

    @F.arrow_udf("array<bigint>")
    def positions(first: pa.Array, second: pa.Array) -> pa.Array:
        at = bit_positions(first.to_numpy(), second.to_numpy(), size)
        return pa.ListArray.from_arrays(np.arange(at.shape[1] + 1, dtype=np.int32) * HASHES, at.T.ravel())

    at = F.col("at") + 1  # the bitmap functions count from 1
    parts = (keys.select(F.explode(positions("first", "second")).alias("at"))
             .groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")))
    packed = np.zeros((size // 32768 + 1, 4096), np.uint8)
    for part, bits in parts.toLocalIterator():
        packed[part - 1] = np.frombuffer(bits, np.uint8)
    return Filter(packed.ravel(), size)


def accepted(keys: DataFrame, level: Filter) -> DataFrame:
    shared = keys.sparkSession.sparkContext.broadcast(level)

    @F.arrow_udf("boolean")
    def passes(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(shared.value.accepts(first.to_numpy(), second.to_numpy()))

    return keys.where(passes("first", "second"))


def build_cascade(listed: DataFrame, corpus_keys: DataFrame) -> Cascade:
    """Filters that together know exactly which of the corpus's keys are listed.

    Both tables hold keys as two hashes, first and second. Only keys that the first filter
    accepts are shuffled, and each further level has about a hundredth of the keys."""
    levels = [build_filter(listed)]
    wrong = accepted(corpus_keys, levels[0]).distinct().join(listed, ["first", "second"], "left_anti")
    right, wrong = listed, materialize(wrong, "accepted_keys")
    while not wrong.isEmpty():
        levels.append(build_filter(wrong))
        right, wrong = wrong, materialize(accepted(right, levels[-1]), "accepted_keys")
    return Cascade(levels)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of an address; both empty without "://"."""
    start = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rules(host: Column, path: Column, shapes: Iterable[tuple[int, int]]) -> Column:
    """Every rule that would fit, longest first, then by longest host.

    shapes: the combinations of host labels and path lengths that the lists use."""
    labels = F.split(host, r"\.")

    def rule(shape: Column) -> Column:
        n, length = shape["labels"], shape["length"]
        own = F.array_join(F.slice(labels, -n, n), ".")
        text = F.concat(own, F.substr(path, F.lit(1), length))
        return F.when((F.size(labels) >= n) & (F.length(path) >= length),
                      F.struct((-F.length(text)).alias("order"), (-F.length(own)).alias("host"), text.alias("rule")))

    kinds = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(length).alias("length")) for n, length in shapes])
    found = F.array_sort(F.filter(F.transform(kinds, rule), lambda r: r.isNotNull()))
    return F.transform(found, lambda r: r["rule"])


def filter_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", max_keys: int = 1 << 25) -> DataFrame:
    """All rows and columns of pages with host, path, rule and verdict.

    rules has the columns verdict (allow or block), host and path. The longest fitting rule
    decides, then the one with the longest host; one that is on both lists blocks. An address
    that no rule fits has a null rule and is allowed, as are null ones and those without
    "://". Rules with nulls and repeated rules change nothing. Columns of pages that share a
    name with a result are replaced.

    Lists of more than max_keys rules are looked up in portions, with a pass over the
    addresses for each, so that no task holds more than about 40 MB of filters.
    """
    listed = materialize(rules.dropna(subset=["verdict", "host", "path"])
                         .select("verdict", ascii_lower(F.col("host")).alias("host"), "path").distinct(), "url_rules")
    shapes = listed.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect()
    host, path = host_and_path(F.col(url_col))
    out = pages.withColumns({"host": host, "path": path})
    if not shapes:
        return out.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    fitting = fitting_rules(F.col("host"), F.col("path"), shapes)

    def keys_of(rule: Column) -> list[Column]:
        return [F.xxhash64(rule).alias("first"), F.xxhash64(rule, F.lit(1)).alias("second")]

    asked = out.select(F.explode(fitting).alias("rule")).select(*keys_of(F.col("rule")))
    portions = -(-listed.count() // max_keys)
    out = out.withColumns({"_rules": fitting, "_allow": F.lit(NOWHERE), "_block": F.lit(NOWHERE)})
    for portion in range(portions):
        here = F.pmod("first", F.lit(portions)) == portion
        for verdict in ("allow", "block"):
            keys = listed.where(F.col("verdict") == verdict).select(*keys_of(F.concat("host", "path")))
            found = first_listed(pages.sparkSession, build_cascade(keys.where(here), asked.where(here)), portions, portion)
            own = found(F.transform("_rules", lambda r: keys_of(r)[0]), F.transform("_rules", lambda r: keys_of(r)[1]))
            out = out.withColumn(f"_{verdict}", F.least(f"_{verdict}", own))
        if portion < portions - 1:
            out = materialize(out, "judged_urls")
    rule = F.get("_rules", F.least("_allow", "_block"))
    verdict = F.when(F.col("_block") < NOWHERE, F.when(F.col("_block") <= F.col("_allow"), "block")).otherwise("allow")
    return out.withColumns({"rule": rule, "verdict": F.coalesce(verdict, F.lit("allow"))}).drop("_rules", "_allow", "_block")


def first_listed(spark: SparkSession, cascade: Cascade, portions: int, portion: int) -> Callable[..., Column]:
    """A function that gives the place of the first listed key in each row's array, or NOWHERE."""
    shared = spark.sparkContext.broadcast(cascade)

    @F.arrow_udf("int")
    def find(first: pa.Array, second: pa.Array) -> pa.Array:
        lengths = np.diff(first.offsets.to_numpy())
        keys = [a.flatten().to_numpy() for a in (first, second)]
        listed = shared.value.contains(*keys) & (keys[0] % portions == portion)
        rows = np.repeat(np.arange(len(lengths)), lengths)
        places = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        out = np.full(len(lengths), NOWHERE, np.int32)
        np.minimum.at(out, rows[listed], places[listed].astype(np.int32))
        return pa.array(out)

    return find


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    rules = spark.createDataFrame(DEFAULT_RULES, "verdict string, host string, path string")
    return filter_urls(read_table(spark, sf_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
