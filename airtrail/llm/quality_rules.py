"""Quality rules: an ordered list of threshold rules learned from labelled text statistics.

Fixed base rules reject very short and very repetitive texts. The learned rules come from
sequential covering: a rule is grown one threshold condition at a time on part of the
labelled rows, by information gain; conditions that do not help on the other part are
pruned; the rows it covers are set aside and the next rule is learned. The result is a
list of readable conditions, applied as one conditional Spark expression.

Only DataFrame functions are used. Learning counts labelled rows per feature and
interval, so all labels take part and the driver sees only the counts.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.tables import materialize, read_table

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_dup_lines", "n_repeat_words")
FEATURES = {
    "n_words": "cast(n_words AS double)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capitals_per_word": "n_capitals / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}


class Condition(NamedTuple):
    feature: str
    at_least: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs without the text, with counts of its words, characters, symbols, lines and repeats.

    Words are runs of characters other than ASCII white space. n_repeat_words counts the
    words inside three-word windows that occur more than once in the text. Null texts have
    zero everywhere. Columns of docs that share a name with a statistic are replaced.
    """
    names = STATISTICS
    kept = [c for c in docs.columns if c != text_col and c not in names]
    text = F.coalesce(F.col(text_col), F.lit(""))
    length = F.length("_text")
    return (docs.select(*kept, text.alias("_text"))
            .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: F.length(F.trim(x, F.lit(SPACE))) > 0))
            .withColumn("_words", F.array_remove(F.split(F.translate("_text", SPACE, " " * 6), " "), ""))
            .select(*kept, F.size("_words").cast("bigint").alias("n_words"),
                    F.length(F.translate("_text", SPACE, "")).cast("bigint").alias("word_chars"),
                    (length - F.length(F.translate("_text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
                    (length - F.length(F.translate("_text", CAPITALS, ""))).cast("bigint").alias("n_capitals"),
                    (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
                    F.expr("""transform(slice(_words, 1, greatest(size(_words) - 2, 0)),
                        (w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2)))""").alias("_windows"))
            .withColumn("_sorted", F.expr("""if(size(array_distinct(_windows)) = size(_windows), array(),
                array_sort(transform(_windows, (h, i) -> struct(h, i))))"""))
            .withColumn("_again", F.expr("""filter(transform(_sorted, (x, j) ->
                if(x.h = get(_sorted, j - 1).h OR x.h = get(_sorted, j + 1).h, x.i, NULL)), i -> i IS NOT NULL)"""))
            .select(*kept, *names[:-1], F.expr("""size(array_distinct(concat(_again, transform(_again, i -> i + 1),
                transform(_again, i -> i + 2))))""").cast("bigint").alias("n_repeat_words")))


def base_failure() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


class _Learner:
    """Counts of good and bad labelled rows per feature interval, under a rule's conditions."""

    def __init__(self, labelled: DataFrame, intervals: int):
        cuts = labelled.agg(*[F.percentile_approx(F.expr(e), [i / intervals for i in range(1, intervals)], 10_000).alias(f)
                              for f, e in FEATURES.items()]).first()
        self.cuts = {f: sorted(set(cuts[f] or [])) for f in FEATURES}
        columns = [F.expr(e).alias(f) for f, e in FEATURES.items()]
        self.rows = materialize(labelled.select("bad", "pruning", *columns), "labelled")

    def counts(self, rule: Rule, covered: list[Rule]) -> dict[str, list[list[int]]]:
        rows = self.rows.where("NOT pruning").where(_all(rule)).where(~_any(covered))
        interval = F.array(*[F.struct(F.lit(f).alias("feature"), sum(
            [(F.col(f) >= c).cast("int") for c in cuts], F.lit(0)).alias("interval")) for f, cuts in self.cuts.items()])
        out = {f: [[0, 0] for _ in range(len(cuts) + 1)] for f, cuts in self.cuts.items()}
        for r in rows.select("bad", F.inline(interval)).groupBy("feature", "interval", "bad").count().collect():
            out[r["feature"]][r["interval"]][r["bad"]] += r["count"]
        return out

    def held_out(self, rule: Rule, covered: list[Rule]) -> list[tuple[int, int]]:
        """Good and bad pruning rows under the first 1, 2, ... conditions of the rule."""
        rows = self.rows.where("pruning").where(~_any(covered))
        sums = [F.sum((_all(rule[:k]) & (F.col("bad") == b)).cast("int")) for k in range(1, len(rule) + 1) for b in (0, 1)]
        found = [x or 0 for x in rows.agg(*sums).first()]
        return list(zip(found[::2], found[1::2]))


def _all(rule: Rule) -> Column:
    return F.expr(" AND ".join(map(str, rule)) or "true")


def _any(rules: list[Rule]) -> Column:
    return F.expr(" OR ".join(f"({' AND '.join(map(str, r))})" for r in rules) or "false")


def learn_rules(labelled: DataFrame, intervals: int = 32, max_rules: int = 8, max_conditions: int = 3,
                min_precision: float = 0.9) -> list[Rule]:
    """Rules for bad texts from rows of statistics with bad (0 or 1) and pruning (boolean).

    A rule is kept if at least min_precision of the pruning rows it covers are bad. No
    labelled rows, or only good ones, give no rules.
    """
    learner = _Learner(labelled, intervals)
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule: Rule = ()
        for _ in range(max_conditions):
            best = _best_condition(learner.counts(rule, rules), learner.cuts)
            if best is None:
                break
            rule += (best,)
        if not rule:
            break
        scores = [(bad - good) / (bad + good) if bad + good else -1.0 for good, bad in learner.held_out(rule, rules)]
        keep = max(range(len(rule)), key=lambda k: (scores[k], -k))
        if (scores[keep] + 1) / 2 < min_precision:
            break
        rules.append(rule[:keep + 1])
    return rules


def _best_condition(counts: dict[str, list[list[int]]], cuts: dict[str, list[float]]) -> Condition | None:
    """The threshold condition with the highest information gain, or None if no one gains."""
    best, best_gain = None, 1e-9
    for feature, cells in counts.items():
        good, bad = (sum(c[k] for c in cells) for k in (0, 1))
        if not good or not bad:
            continue
        before = math.log2(bad / (good + bad))
        below_good = below_bad = 0
        for cell, cut in zip(cells, cuts[feature]):
            below_good, below_bad = below_good + cell[0], below_bad + cell[1]
            for at_least, g, b in ((False, below_good, below_bad), (True, good - below_good, bad - below_bad)):
                gain = b * (math.log2(b / (g + b)) - before) if b else 0.0
                if gain > best_gain:
                    best, best_gain = Condition(feature, at_least, float(cut)), gain
    return best


def apply_rules(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """statistics with base_failed, rule (number of the first rule that rejects, or null) and kept."""
    first = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        first = F.when(_all(rule), F.lit(number)).otherwise(first)
    features = statistics.withColumns({f: F.expr(e) for f, e in FEATURES.items() if f != "n_words"})
    return (features.withColumn("base_failed", base_failure()).withColumn("rule", first)
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()).drop(*[f for f in FEATURES if f != "n_words"]))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """Statistics and verdict of every document; labels holds (id, label), 0 marking bad texts.

    Null labels are ignored, and documents without a label are only judged. Base failures
    are left out of learning, since their verdict is fixed. Repeated rows are kept. Columns of
    docs that share a name with a statistic, a feature or a verdict are replaced.
    """
    own = docs.drop(*[c for c in (*FEATURES, "base_failed", "rule", "kept") if c not in (id_col, text_col)])
    statistics = materialize(text_statistics(own, text_col), "statistics")
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        id_col, (F.col(label_col) == 0).cast("int").alias("bad"))
    labelled = (statistics.where(~base_failure()).select(id_col, *STATISTICS).join(known, id_col)
                .withColumn("pruning", F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 0))
    return apply_rules(statistics, learn_rules(labelled))


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and quality verdict for every document of the corpus."""
    return judge_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
