"""Benchmark decontamination: documents that contain passages of evaluation items.

A benchmark item is cut into windows of ten consecutive words. A document contains a window
only if it contains every word of it, so a window needs to be looked up by one necessary
word, its prefix: the rarest in the corpus. The steps are a prefix-filtered join:

1. Count how often each benchmark word occurs in the corpus, and key every window by its
   rarest word and the word that follows it.
2. Join document words with these keys. The key's place in the window gives the only place
   where the window can start; it must lie inside the document.
3. Compare the words from there on with the whole window, in the same pass.

The windows are broadcast, in several parts if they are many, so texts are never shuffled.
Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.tables import broadcast_if_small, broadcast_parts, materialize, read_table

WINDOW = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def plain_words(text: Column) -> Column:
    """Runs of digits, letters and all characters beyond ASCII, with A-Z lower-cased; empty for null."""
    return F.coalesce(F.array_remove(F.split(F.translate(text, UPPER, LOWER), NO_WORD), ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Rows (item, window) for every run of width words; a shorter item is one window, an empty one none."""
    words = items.select(F.col(id_col).alias("item"), plain_words(F.col(text_col)).alias("w")).where("size(w) > 0")
    return words.select("item", F.explode(F.expr(
        f"transform(sequence(0, greatest(size(w) - {width}, 0)), i -> slice(w, i + 1, {width}))")).alias("window")).distinct()


def _united(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _single_words(words: DataFrame) -> DataFrame:
    """words (key, w) with a row for each word and its place; the outer form keeps the planner
    from splitting the text a second time for a filter on empty arrays."""
    return words.select("*", F.posexplode_outer("w").alias("at", "word"))


def keyed_windows(windows: DataFrame, words: DataFrame) -> DataFrame:
    """Distinct windows with their rarest word, the word after it and its place."""
    distinct = windows.select("window").distinct()
    vocabulary = materialize(distinct.select(F.explode("window").alias("word")).distinct(), "vocabulary")
    found = _united([_single_words(words).join(part, "word").select("word") for part in broadcast_parts(vocabulary, "word")])
    counts = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarest = (distinct.select("window", F.posexplode("window").alias("place", "word")).join(counts, "word")
              .groupBy("window").agg(F.count(F.lit(1)).alias("present"), F.min(F.struct("n", "place", "word")).alias("k"))
              .where("present = size(window)"))  # a word that no document has rules the window out
    return rarest.select("window", F.col("k.word").alias("word"), F.col("k.place").alias("place"),
                         F.expr("get(window, k.place + 1)").alias("after"))


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", width: int = WINDOW) -> DataFrame:
    """All rows and columns of docs, with n_words, n_hit (words inside benchmark windows),
    items (sorted distinct ids of the items found, as strings) and contaminated.

    Null and wordless texts have no words and no hits; items without words are never found,
    and without items nothing is. Repeated rows get equal results. Columns of docs that
    share a name with the new ones are replaced.
    """
    keyed = docs.drop("n_words", "n_hit", "items", "contaminated").withColumn("_key", F.xxhash64(id_col, text_col))
    words = keyed.select(F.col("_key").alias("key"), plain_words(F.col(text_col)).alias("w"))
    windows = materialize(item_windows(items, item_id_col, item_text_col, width), "windows")
    keys = materialize(keyed_windows(windows, words), "keys")
    same = """at >= place AND at - place + size(window) <= size(w) AND (after IS NULL OR get(w, at + 1) = after)
        AND slice(w, at - place + 1, size(window)) = window"""
    places = _united([_single_words(words).join(part, "word").where(same).select("key", (F.col("at") - F.col("place")).alias("start"), "window")
                      for part in broadcast_parts(keys, "word")])
    found = materialize(places.distinct(), "found")
    items_found = (found.select("key", "window").distinct().join(windows, "window")
                   .groupBy("key").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")))
    covered = found.groupBy("key").agg(F.collect_list(F.expr("sequence(start, start + size(window) - 1)")).alias("hit")).select(
        "key", F.size(F.array_distinct(F.flatten("hit"))).cast("bigint").alias("n_hit"))
    result = covered.join(items_found, "key", "left").withColumnRenamed("key", "_key")
    return (keyed.withColumn("n_words", F.size(plain_words(F.col(text_col))).cast("bigint"))
            .join(broadcast_if_small(materialize(result, "contaminated")), "_key", "left").drop("_key")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("bigint")))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
            .withColumn("contaminated", F.col("n_hit") > 0))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and items of the benchmark found in every document of the corpus."""
    found = find_contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
