"""Each stage of the corpus pipeline on its own: what it must drop goes, what is clean stays.

The texts are random words made up for the tests.
"""

import random

import pytest

import corpus_pipeline as P

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(seed: int, n: int = 100) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9))) for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "xx", f"s{(i or 0) % 2}", len(t or "")) for i, t in texts], DOCS)


def test_toxic_documents_go(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"  # the smaller tables label too few toxic texts to learn from
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(P.COLUMNS)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")  # of some of the documents
    toxic, clean = ({r["doc_id"] for r in labels.where(f"toxic = {value}").collect()} for value in (1, 0))
    kept = P.drop_toxic(spark, docs, sf_dir)
    assert kept.columns == P.COLUMNS
    left = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert toxic and len(left & toxic) <= 0.2 * len(toxic)
    assert len(left & clean) >= 0.98 * len(clean)


def test_one_document_of_each_group_stays(spark, sf_dir):
    first, near = words(1), words(1)
    near[50] = "changed"
    texts = [(5, " ".join(first)), (3, " ".join(near)), (9, " ".join(first)), (7, " ".join(words(2))), (7, " ".join(words(2))), (8, None), (10, "")]
    kept = P.drop_near_duplicates(spark, table(spark, texts), sf_dir)
    assert kept.columns == P.COLUMNS
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 7, 8, 10]


def test_repeated_passages_are_cut_and_the_rest_stays(spark, sf_dir):
    passage = " ".join(words(3, 60))
    texts = {i: " ".join(words(10 + i, 40)) + "\n" + (passage if i < 2 else "") for i in range(4)}
    got = {r["doc_id"]: r for r in P.cut_repeated_passages(spark, table(spark, [*texts.items(), (9, None)]), sf_dir).collect()}
    assert set(got) == {0, 1, 2, 3, 9} and got[9]["text"] is None
    for i, text in texts.items():
        assert got[i]["text"] == (text[:-len(passage) - 1] if i < 2 else text)
        assert got[i]["n_chars"] == len(got[i]["text"])


def test_documents_with_benchmark_passages_go(spark, sf_dir):
    item = next(r["text"] for r in spark.read.parquet(f"{sf_dir}/benchmark.parquet").collect() if len((r["text"] or "").split()) >= 10)
    around = " ".join(words(20))
    texts = [(1, f"{around} {item} {around}"), (2, around), (3, None)]
    kept = P.drop_contaminated(spark, table(spark, texts), sf_dir)
    assert kept.columns == P.COLUMNS and sorted(r["doc_id"] for r in kept.collect()) == [2, 3]


def test_mix_keeps_taken_documents_with_their_copies(spark, sf_dir):
    docs = table(spark, [(i, " ".join(words(i, 50))) for i in range(200)])
    mixed = P.mix(spark, docs, sf_dir).collect()
    taken = {s: sum(r["copies"] for r in mixed if r["source"] == s) for s in ("s0", "s1")}
    # Sources of equal size with weights 1 and 2 share what both hold.
    assert taken["s0"] == pytest.approx(200 / 3, abs=2) and taken["s1"] == pytest.approx(400 / 3, abs=2)
    assert all(1 <= r["copies"] <= 3 for r in mixed)
