"""The stages from raw documents to sequences, on small made-up rows with nulls, copies and clashing column names."""

import random

import pytest

import corpus_pipeline

#: Names that operators give to columns of their own.
CLASHING = ("score", "predicted", "size", "repeats", "target", "component_id", "kept", "row", "id", "n_shingles", "key")


@pytest.fixture(scope="module")
def odd_docs(spark, sf001):
    r = random.Random(3)
    good = [x.text for x in spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) > 400").orderBy("doc_id").limit(12).collect()]
    passage = " ".join(f"shared{r.randint(0, 9999)}" for _ in range(60))
    texts = [None, "", " \n", "one", *good, good[0], good[1] + " end", f"{good[2]} {passage}", f"{passage} {good[3]}", "long " * 100_000]
    rows = [(i or None, t, None if i % 5 == 0 else f"s{i % 3}", *[f"own {i}"] * len(CLASHING)) for i, t in enumerate(texts)]
    rows.append(rows[7])
    return spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING))


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_return_the_columns_of_their_documents(spark, sf001, odd_docs, name, stage):
    out = stage(spark, odd_docs, sf001)
    assert out.schema.simpleString() == odd_docs.schema.simpleString()
    for row in out.drop("text").collect():
        assert len({row[c] for c in CLASHING}) == 1 and row.score == f"own {row.doc_id or 0}"
    assert stage(spark, odd_docs.limit(0), sf001).count() == 0


def test_near_copies_go_and_other_documents_stay(spark, sf001, odd_docs):
    kept = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, odd_docs, sf001).select("doc_id").collect()}
    assert {None, 1, 2, 3, *range(4, 16)} <= kept and not {16, 17} & kept


def test_shared_passages_are_cut_out_of_all_documents(spark, sf001, odd_docs):
    texts = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, odd_docs.where("doc_id IN (6, 7, 18, 19)").distinct(), sf001).collect()}
    assert all("shared" not in text for text in texts.values()) and len(texts) == 4


def test_last_stage_places_every_document(spark, sf001, odd_docs):
    placed = corpus_pipeline.pack_sequences(spark, odd_docs, sf001)
    assert placed.where("piece = 0").count() == odd_docs.count()
    assert corpus_pipeline.pack_sequences(spark, odd_docs.limit(0), sf001).count() == 0
