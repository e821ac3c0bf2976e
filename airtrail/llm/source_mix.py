"""Mixing sources to target weights by hash thresholds.

Every document gets a fixed 64-bit hash. A source below its share is taken whole a number of
times, and the rest of its target comes from the documents whose hash lies below a threshold.
The threshold is found from sums alone: words are summed by source and the first digit of the
hash, the digit in which the running sum crosses the target is split by the next digit, and so
on. A second threshold, for shorter documents only, fills the gap that a long document at the
first one leaves. Nothing is sorted, only one digit per source is refined, and reruns choose the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrail.llm.tables import broadcast_if_small, materialize, read_table
from airtrail.operators.ranking import number_rows

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
DIGIT_BITS, DIGITS = 14, 3  # 42 bits of the hash
WORD = "[^\\x20\\x09-\\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """sources (source_key, source_size) with each one's target.

    Sources in key order get the weights in turn and share the total size by weight. A target
    above max_repeats times its source stops there, and the excess is shared among the others.
    """
    numbered = number_rows(sources, ["source_key"], start=0)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("row_no") % len(weights) + 1).cast("int"))
    weighed = materialize(numbered.select("source_key", "source_size", weight.alias("weight")), "sources")
    most = F.col("source_size") * max_repeats
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        stopped = most <= F.col("weight") * F.lit(share)
        n, used, open_weight = weighed.agg(F.count(F.when(stopped, 1)), F.sum(F.when(stopped, most)),
                                           F.sum(F.when(~stopped, F.col("weight")))).first()
        if n == full or not open_weight:
            break
        share, full = (total - (used or 0)) / open_weight, n
    return weighed.select("source_key", "source_size", F.least(most.cast("double"), F.col("weight") * F.lit(share)).alias("target"))


def hash_thresholds(sized: DataFrame, budgets: DataFrame, limit: str) -> DataFrame:
    """budgets (source_key, budget, ...) with the threshold in column `limit` and budget reduced.

    Documents (source_key, rank, size) with a rank below the threshold sum up to the budget or
    less; the next document would exceed it.
    """
    state = budgets.withColumn(limit, F.lit(0).cast("bigint"))
    for level in range(DIGITS):
        below = F.shiftright("rank", DIGIT_BITS * (DIGITS - level))
        digit = F.shiftright("rank", DIGIT_BITS * (DIGITS - level - 1)).bitwiseAND((1 << DIGIT_BITS) - 1)
        sums = (sized.withColumn(limit, below).join(state.select("source_key", "budget", limit), ["source_key", limit])
                .groupBy("source_key", "budget", digit.alias("digit")).agg(F.sum("size").alias("size")))
        running = sums.withColumn("upto", F.sum("size").over(Window.partitionBy("source_key").orderBy("digit")))
        fits = F.col("upto") <= F.col("budget")
        passed = running.groupBy("source_key").agg(F.max(F.when(fits, F.col("upto"))).alias("passed"),
                                                   F.min(F.when(~fits, F.col("digit"))).alias("digit"))
        # Without a digit that exceeds the budget, all documents below the next prefix are in.
        state = materialize(state.join(passed, "source_key", "left").withColumns({
            "budget": F.col("budget") - F.coalesce("passed", F.lit(0)),
            limit: F.col(limit) * (1 << DIGIT_BITS) + F.coalesce("digit", F.lit((1 << DIGIT_BITS) - 1))}).drop("passed", "digit"), "thresholds")
    return state


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """All rows and columns of docs with size (words), source_size, target, copies and taken.

    copies says how often the mix takes the document, at most max_repeats times. A null
    source is a source of its own, ordered last; null and wordless texts have size 0.
    The hash comes from id and text, so rows with a null or equal id are decided about one by one
    if their texts differ; rows equal in both are taken alike. Columns of docs that share a name with
    the new ones are replaced.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint")
    keyed = (docs.drop("size", "source_size", "target", "copies", "taken")
             .withColumn("_key", F.when(F.col(source_col).isNull(), "1").otherwise(F.concat(F.lit("0"), F.col(source_col).cast("string"))))
             .withColumn("_rank", F.shiftrightunsigned(F.xxhash64(id_col, text_col, F.lit("mix")), 64 - DIGIT_BITS * DIGITS))
             .withColumn("size", size))
    sized = materialize(keyed.select(F.col("_key").alias("source_key"), F.col("_rank").alias("rank"), "size"), "sizes")
    targets = source_targets(sized.groupBy("source_key").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(max_repeats))).otherwise(0)
    budgets = targets.withColumn("whole", whole.cast("int")).withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = hash_thresholds(sized, budgets, "limit").withColumn("gap", F.col("budget"))
    # The document at the threshold may be long: fill what it leaves open with shorter ones after it.
    shorter = (sized.join(broadcast_if_small(plan.select("source_key", "limit", "gap")), "source_key")
               .where("rank >= limit AND size <= gap AND size > 0").select("source_key", "rank", "size"))
    plan = hash_thresholds(shorter, plan, "second_limit").select(
        F.col("source_key").alias("_key"), "source_size", "target", F.struct("whole", "limit", "gap", "second_limit").alias("_plan"))
    extra = F.expr("_rank < _plan.limit OR (size <= _plan.gap AND _rank < _plan.second_limit)").cast("int")
    return (keyed.join(broadcast_if_small(plan), "_key", "left")
            .withColumn("copies", F.least(F.col("_plan.whole") + extra, F.lit(max_repeats)))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop("_key", "_rank", "_plan"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes from every document of the corpus."""
    return mix_sources(read_table(spark, sf_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
