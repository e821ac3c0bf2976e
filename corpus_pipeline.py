"""Corpus preparation: drop toxic and duplicate texts, cut repeated passages, drop benchmark
passages, and mix the sources.

Each stage takes (spark, docs, sf_dir) and returns documents; sf_dir holds the tables labels
and benchmark. run() writes every stage's result and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.decontamination import find_contamination
from airtrail.llm.near_duplicates import near_duplicates
from airtrail.llm.repeated_passages import remove_repeated_passages, whole_characters
from airtrail.llm.source_mix import mix_sources
from airtrail.llm.tables import materialize, read_table
from airtrail.llm.toxicity import score_toxicity

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return score_toxicity(docs, read_table(spark, sf_dir, "labels")).where("predicted = 0").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; repeated rows count as duplicates too."""
    kept = near_duplicates(docs).where("kept").select("row_key")
    return (docs.withColumn("row_key", F.xxhash64("doc_id", "text")).join(kept, "row_key", "left_semi")
            .dropDuplicates(["row_key"]).select(COLUMNS))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that also occur elsewhere."""
    cut = remove_repeated_passages(docs)
    hit = F.size("removed") > 0
    text = F.when(hit, whole_characters(F.when(hit, F.col("rest")).otherwise(F.lit(b"")))).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where("NOT contaminated").select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the source mix takes, with the number of copies."""
    return mix_sources(docs).where("copies > 0").select(*COLUMNS, "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents, each written as Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents").select(COLUMNS)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
