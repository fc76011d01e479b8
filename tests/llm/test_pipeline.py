"""Each stage of the corpus pipeline, and the whole run. All documents are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, copy string, sources string, count long"


def document(doc_id, text, source="x"):
    return doc_id, text, "en", source, 1, "c", "s", 1


def prose(rng, words=60):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


@pytest.fixture
def corpus(spark, workdir):
    """A folder with documents and labels; toxic texts hold words of their own."""
    rng = random.Random(3)
    rows = [document(i, prose(rng) + (" vilething nastyword" if i % 4 == 0 else ""), rng.choice(["x", "y", None])) for i in range(400)]
    base = prose(rng)
    rows += [document(1000, base), document(1001, base.replace(" ", "  ")), document(1002, base + " end"), document(1003, None), document(1004, " "),
             document(1005, ""), document(1006, "short")]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{workdir}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(0, 400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    return workdir, spark.read.parquet(f"{workdir}/documents.parquet")


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_toxic_documents_go_and_others_stay(spark, corpus):
    folder, docs = corpus
    kept = pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == [i for i in ids(docs) if i >= 1000 or i % 4]


def test_one_document_of_each_group_of_copies_stays(spark, corpus):
    folder, docs = corpus
    exact = pipeline.drop_exact_copies(spark, docs, folder)
    assert exact.columns == docs.columns and sorted(set(ids(docs)) - set(ids(exact))) == [1001, 1005]
    near = pipeline.drop_near_copies(spark, docs, folder)
    assert near.columns == docs.columns and sorted(set(ids(docs)) - set(ids(near))) == [1001, 1002]


def test_mix_repeats_whole_documents(spark, corpus):
    folder, docs = corpus
    mixed = pipeline.mix_to_weights(spark, docs, folder)
    assert mixed.columns == docs.columns
    times = {i: ids(mixed).count(i) for i in ids(docs)}
    assert max(times.values()) == 2 and times[1003] == times[1004] == times[1005] == 1


def test_run_returns_ids_of_what_all_stages_keep(spark, corpus):
    folder, _ = corpus
    kept = set(ids(pipeline.run(spark, folder)))
    assert kept and not kept & {1001, 1002, 1005} and all(i >= 1000 or i % 4 for i in kept)


def test_stages_of_an_empty_table(spark, corpus):
    folder, docs = corpus
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0
