"""Tokenizers, classifiers and neighbour search. All texts and vectors are made up for the tests."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorflow.llm.boosting import fit_forest
from sensorflow.llm.neighbours import hilbert_keys, nearest_neighbours
from sensorflow.llm.quality import score_quality
from sensorflow.llm.queries import tokenizer_path
from sensorflow.llm.token_files import WordCachedEncoder, pack, read_tokens, token_file_index, unpack, write_token_file
from sensorflow.llm.toxicity import score_toxicity
from sensorflow.session import scratch_dir

TEXTS = "doc_id long, text string, ids string, score double"


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(1)
    signs = " ab\n\t.,é日ththeining  aeiou😀　▁0123$\r\x00"
    return [None, "", " ", "  ", "\n", "a" * 700, " " * 90, "the " * 400, "<|endoftext|> a <s>"] + [
        "".join(rng.choice(signs) for _ in range(rng.randrange(0, 150))) for _ in range(600)]


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31])
def test_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001).astype(np.uint32)
    packed = pack(ids, width)
    assert len(packed) == (1001 * width + 7) // 8
    assert (unpack(packed, width, 0, 1001) == ids).all() and (unpack(packed, width, 13, 777) == ids[13:777]).all()


def test_token_file_holds_the_tokenizers_ids(spark, odd_texts):
    odd_texts = [*odd_texts, "one <|endoftext|> two<|endoftext|>", "<|endoftext|>"]
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = [x.ids + [2] for x in tokenizer.encode_batch([t or "" for t in odd_texts], add_special_tokens=False)]
    rows = [(i * 3, t, "x", 0.0) for i, t in enumerate(odd_texts)]
    random.Random(2).shuffle(rows)
    folder = scratch_dir(spark, "token-test")
    write_token_file(spark.createDataFrame(rows, TEXTS).repartition(5), folder, path)
    got = token_file_index(spark, folder).orderBy("doc_id").collect()
    start = 0
    for i, (row, ids) in enumerate(zip(got, expected, strict=True)):
        assert tuple(row) == (i * 3, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    assert read_tokens(spark, folder, 30).tolist() == expected[10] and len(read_tokens(spark, folder, 31)) == 0


def test_cached_words_survive_a_full_cache(odd_texts):
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        small = WordCachedEncoder(file.read(), cached_words=3)
    once = [x.tolist() for x in small.encode(odd_texts)]
    assert [small.encode([t])[0].tolist() for t in odd_texts] == once


def test_signs_behind_words_are_encoded_once(monkeypatch):
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = WordCachedEncoder(file.read())
    rng, whole, given = random.Random(4), encoder._encode, []
    words = ["".join(rng.choices("thaeinéñß", k=9)) for _ in range(500)]
    texts = [" ".join(word + rng.choice([",", ".", "...", "'s", "$1", ""]) for word in words) for _ in range(20)]
    texts.append("don't they'll ab×c aΩb Ωa, e\u0301a x2 a_b it's\nso é.\nEn")
    expected = [np.frombuffer(ids, dtype=np.uint32).tolist() for ids in whole(texts)]
    monkeypatch.setattr(encoder, "_encode", lambda new: given.extend(new) or whole(new))
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected
    assert len(given) < 20


def test_known_words_are_kept_without_signs():
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = WordCachedEncoder(file.read())
    words = made_up_words(500)
    ids = encoder.encode([" ".join(word + sign for word in words) for sign in (",", ".", "!", ")", "")])
    assert len(encoder.cache) < 520
    assert [x.tolist() for x in ids] == [x.ids for x in encoder.tokenizer.encode_batch(
        [" ".join(word + sign for word in words) for sign in (",", ".", "!", ")", "")])]


def made_up_words(count):
    rng = random.Random(7)
    return ["".join(rng.choice(["th", "ou", "her", "in", "an", "g", "t"]) for _ in range(6)) for _ in range(count)]


def test_forest_learns_an_interaction():
    x = np.random.default_rng(0).normal(size=(4000, 5))
    y = ((x[:, 1] > 0) ^ (x[:, 3] > 0.5)).astype(float)
    forest = fit_forest(x[:3000], y[:3000])
    assert ((forest.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert fit_forest(np.empty((0, 5)), np.empty(0)).predict(x[:1])[0] == pytest.approx(0.5)


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    documents, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 0
    scores = score_quality(documents, labels, ~held_out).join(labels, "doc_id").where(held_out)
    right = scores.agg(F.avg(((F.col("score") > 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.97


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    plain, bad = [f"word{i}" for i in range(300)], ["slurone", "slurtwo", "slurthree"]
    rows, marks = [(9_000_000, None, "x", 0.0)], []
    for i in range(4000):
        words = [rng.choice(plain) for _ in range(rng.choice([20, 60, 900]))]
        toxic = i % 8 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(bad) + rng.choice(["", ",", "s"])
        rows.append((i, " ".join(words), "x", 0.0))
        marks.append((i, int(toxic) if i % 3 else None))
    got = score_toxicity(spark.createDataFrame(rows, TEXTS), spark.createDataFrame(marks, "doc_id long, toxic int"), F.col("doc_id") % 5 != 0)
    scores = {r.doc_id: r.score for r in got.collect()}
    assert len(scores) == len(rows) and scores[9_000_000] < 0.5
    assert all((scores[i] >= 0.5) == (i % 8 == 0) for i in range(0, 4000, 5))


def test_toxicity_of_a_rare_language(spark):
    rng = random.Random(6)
    rows, marks = [], []
    for i in range(3000):
        rare = i % 10 == 3
        words = [rng.choice("abcdefgh") + ("o" if rare else "e") + str(rng.randrange(40)) for _ in range(30)]
        toxic = i % 100 == 3 or i % 10 == 0
        if toxic:
            words[rng.randrange(30)] = "rareslur" if rare else "slur"
        rows.append((i, " ".join(words), "x", 0.0))
        marks.append((i, int(toxic) if i % 3 else None))
    got = score_toxicity(spark.createDataFrame(rows, TEXTS), spark.createDataFrame(marks, "doc_id long, toxic int"), F.col("doc_id") % 7 < 4)
    scores = {r.doc_id: r.score for r in got.collect()}
    held_out = [i for i in scores if i % 7 >= 4]
    assert all(scores[i] >= 0.5 for i in held_out if i % 100 == 3)
    assert sum((scores[i] >= 0.5) != (i % 100 == 3 or i % 10 == 0) for i in held_out) < 0.01 * len(held_out)


def test_models_without_labels(spark):
    documents = spark.createDataFrame([(1, "a", "x", 0.0), (2, None, "x", 0.0)], TEXTS)
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    assert {r.score for r in score_quality(documents, labels, F.lit(True)).collect()} == {0.5}
    assert {r.score for r in score_toxicity(documents, labels, F.lit(True)).collect()} == {0.0}
    assert score_quality(documents.limit(0), labels, F.lit(True)).count() == score_toxicity(documents.limit(0), labels, F.lit(True)).count() == 0


def test_hilbert_keys_step_to_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(grid, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(3000, 16)) + 2 * rng.normal(size=(20, 16))[rng.integers(0, 20, 3000)]
    x[100:160] = x[100]
    odd = [(5000, None), (5050, []), (5100, [0.0] * 16), (5150, [float("nan")] * 16), (5200, [None] * 16), (5250, [1.0] * 3)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = {}
    for r in got:
        assert r.score == pytest.approx(units[r.query_id] @ units[r.vec_id], abs=1e-12)
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert set(found) == set(range(0, 3000, 50)) and all(sorted(f) == [1, 2, 3, 4, 5] for f in found.values())
    assert list(found[150].values()) and [found[150][i] for i in range(1, 6)] == [100, 101, 102, 103, 104]
    assert [found[100][i] for i in range(1, 6)] == [101, 102, 103, 104, 105]
    best = {q: set(np.argsort(-(units @ units[q]) + 9 * (np.arange(3000) == q))[:5]) for q in found if q not in (100, 150)}
    assert sum(len(best[q] & set(found[q].values())) for q in best) >= 0.9 * 5 * len(best)


def test_neighbours_among_nearly_equal_vectors(spark, monkeypatch):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(2400, 16))
    x[:800] = x[0] + 1e-7 * rng.normal(size=(800, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    sizes, kind = spark.sparkContext.accumulator(0), type(table.groupBy("vec_id"))
    apply = kind.applyInPandas

    def watched(self, search, schema):
        def seen(rows):
            sizes.add(int((~rows["asked"]).sum() > 400))
            return search(rows)
        return apply(self, seen, schema)

    monkeypatch.setattr(kind, "applyInPandas", watched)
    got = nearest_neighbours(table, F.col("vec_id") % 100 == 0, curves=8, group_vectors=200).collect()
    assert sizes.value == 0
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = {q: sorted(r.score for r in got if r.query_id == q) for q in range(0, 800, 100)}
    for q, scores in found.items():
        assert scores == pytest.approx(np.sort(np.delete(units @ units[q], q))[-5:], abs=1e-11)


def test_neighbours_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest_neighbours(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1)]
    assert nearest_neighbours(few.limit(0), F.lit(True)).count() == 0
