"""Language of web pages from several kinds of evidence.

Four sources are combined by Bayes' rule: the text itself, the language that the markup
declares, and the languages usual on the page's host and under its address suffix. The text
model counts byte trigrams of the labelled documents of the whole corpus. How far
declarations can be trusted, and what hosts usually hold, is counted over all pages; a host
with few pages leans on its suffix, and a rare suffix on the whole web.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.bytehash import LOWER, Block, text_blocks
from airtrail.llm.tables import broadcast_if_small, materialize, read_table

BUCKETS = 1 << 13
MAX_EVIDENCE = 12.0  # neighbouring trigrams repeat each other's evidence, so the text's weight is limited
HOST_STRENGTH, SUFFIX_STRENGTH = 5.0, 20.0


def trigram_buckets(block: Block) -> np.ndarray:
    """Hash bucket of the three lower-cased bytes from each position on."""
    letters = LOWER[block.data].astype(np.uint32)
    if len(letters) < 3:
        return np.zeros(0, np.int64)
    code = letters[:-2] | letters[1:-1] << np.uint32(8) | letters[2:] << np.uint32(16)
    return ((code * np.uint32(0x9E3779B1)) >> np.uint32(19)).astype(np.int64)


def trigram_model(docs: DataFrame, text_col: str, lang_col: str) -> tuple[list[str], np.ndarray]:
    """Languages and, per language and bucket, the log probability of a trigram."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for block in text_blocks(batch.column("text")):
                buckets = trigram_buckets(block)
                for i, (a, b) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
                    own = np.bincount(buckets[a:max(b - 2, a)], minlength=BUCKETS)
                    lang = langs[block.first + i]
                    totals[lang] = totals[lang] + own if lang in totals else own
        for lang, own in totals.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(own[used])], ["lang", "bucket", "n"])

    counted = (docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
               .select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
               .mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    cells = counted.toArrow()
    langs = sorted(set(cells.column("lang").to_pylist()))
    table = np.full((len(langs), BUCKETS), 0.5)
    place = {lang: k for k, lang in enumerate(langs)}
    np.add.at(table, ([place[x] for x in cells.column("lang").to_pylist()], cells.column("bucket").to_numpy()), cells.column("n").to_numpy())
    return langs, np.log(table / table.sum(1, keepdims=True))


def page_languages(pages: DataFrame, docs: DataFrame, html_col: str = "html", url_col: str = "url",
                   text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """All rows and columns of pages with language, confidence (its probability), text_language
    (by the text alone) and declared_language.

    A page without text, address or declaration is judged by what is left; equal
    probabilities go to the first language in alphabetical order. Without labelled documents
    the languages are null. Columns of pages that share a name with the new ones are replaced.
    """
    new = ("language", "confidence", "text_language", "declared_language")
    langs, model = trigram_model(docs, text_col, lang_col)
    if not langs:
        return pages.drop(*new).withColumns({c: F.lit(None).cast("double" if c == "confidence" else "string") for c in new})

    @F.arrow_udf("array<double>")
    def text_evidence(text: pa.Array) -> pa.Array:
        rows = []
        for block in text_blocks(text):
            buckets = trigram_buckets(block)
            for a, b in zip(block.offsets[:-1], block.offsets[1:]):
                own = buckets[a:max(b - 2, a)]
                score = model[:, own].sum(1) / max(1.0, len(own) / 200)
                score = np.maximum(score - score.max(), -MAX_EVIDENCE)
                rows.append(np.exp(score) / np.exp(score).sum())
        return pa.array([r.tolist() for r in rows], pa.list_(pa.float64()))

    visible = F.regexp_replace(F.regexp_replace(html_col, r"(?is)<(script|style|nav|header|footer|aside)\b.*?</\1\s*>|<!--.*?-->", " "), r"<[^>]*>|&[#\w]+;", " ")
    host = F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(html_col, r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    keyed = pages.drop(*new).withColumn("_page", F.xxhash64(url_col, html_col))
    evidence = materialize(keyed.select("_page", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(declared, F.lit("")).alias("declared"),
                                        text_evidence(visible).alias("text")).withColumn("suffix", F.substring_index("host", ".", -1)), "evidence")
    every = evidence.select("host", "suffix", "declared", F.posexplode("text").alias("lang", "p"))

    def counts(*keys: str) -> DataFrame:
        return every.groupBy(*keys, "lang").agg(F.sum("p").alias("n"))

    def as_array(counted: DataFrame, *keys: str) -> DataFrame:
        return counted.groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list(F.struct("lang", "n"))), lambda x: x["n"]).alias("n"))

    web = [r["n"] for r in counts().orderBy("lang").collect()]
    total = sum(web)
    overall = F.array(*[F.lit((n + 1) / (total + len(langs))) for n in web])

    def smoothed(n: str, prior: str, strength: float) -> str:
        return f"transform({n}, (x, i) -> (x + {strength}D * {prior}[i]) / (aggregate({n}, 0D, (a, b) -> a + b) + {strength}D))"

    suffixes = as_array(counts("suffix"), "suffix").withColumn("web", overall).select(
        "suffix", F.expr(smoothed("n", "web", SUFFIX_STRENGTH)).alias("suffix_share"))
    hosts = (as_array(counts("host", "suffix"), "host", "suffix").join(suffixes, "suffix")
             .select("host", F.expr(smoothed("n", "suffix_share", HOST_STRENGTH)).alias("prior")))
    given = (as_array(counts("declared"), "declared").withColumn("web", F.array(*map(F.lit, web)))
             .select("declared", F.expr("transform(n, (x, i) -> (x + 0.1D) / (web[i] + 1D))").alias("trust")))
    joined = (evidence.join(broadcast_if_small(materialize(hosts, "hosts")), "host")
              .join(broadcast_if_small(materialize(given, "declared")), "declared"))
    names = F.array(*map(F.lit, langs))
    weighed = joined.withColumn("joint", F.expr("transform(text, (p, i) -> p * prior[i] * trust[i])"))
    best = F.array_max("joint")
    judged = weighed.select("_page", F.element_at(names, F.array_position("joint", best).cast("int")).alias("language"),
                            (best / F.aggregate("joint", F.lit(0.0), lambda a, b: a + b)).alias("confidence"),
                            F.element_at(names, F.array_position("text", F.array_max("text")).cast("int")).alias("text_language"),
                            F.when(F.col("declared") != "", F.col("declared")).alias("declared_language")).dropDuplicates(["_page"])
    return keyed.join(judged, "_page", "left").drop("_page")


def web_page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every page."""
    return page_languages(read_table(spark, sf_dir, "pages"), read_table(spark, sf_dir, "documents")).select(
        "page_id", "url", "language", "confidence", "text_language", "declared_language")
