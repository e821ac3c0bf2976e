"""Distributed consecutive numbering equals a plain sort-and-count."""

import random

from airtrail.operators.ranking import number_rows


def test_number_rows_matches_sorted_order(spark):
    rng = random.Random(7)
    # Made-up keys: many partitions' worth of rows with unique (a, b) pairs and ties in a.
    rows = [(rng.randint(0, 50), i, rng.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b int, v double").repartition(11)
    got = {(r["a"], r["b"]): r["n"] for r in number_rows(df, ["a", "b"], start=5, out_col="n",
                                                          partitions=7).collect()}
    expected = {key: 5 + i for i, key in enumerate(sorted((a, b) for a, b, _ in rows))}
    assert got == expected


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "a int, b int")
    assert number_rows(df, ["a", "b"], start=1).count() == 0
