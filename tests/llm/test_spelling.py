"""Spelling variants against comparing all pairs of words. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from sensorflow.llm.spelling import Acceptor, count_words, near_words, spelling_variants


def near(one, other):
    short, long_ = sorted((one, other), key=len)
    if len(short) == len(long_):
        return sum(a != b for a, b in zip(short, long_)) == 1
    return len(long_) - len(short) == 1 and any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def made_up_words(rng, letters, count, longest):
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randrange(5, longest))) for _ in range(count)})


def test_acceptor_finds_each_pair_once():
    rng = random.Random(2)
    for _ in range(100):
        words = sorted({"".join(rng.choice("abc") for _ in range(rng.randrange(6))) for _ in range(rng.randrange(1, 40))})
        found = [tuple(sorted(pair)) for pair in Acceptor(words).neighbours()]
        assert sorted(found) == [pair for pair in combinations(words, 2) if near(*pair)]


@pytest.mark.parametrize("partition_words", [50_000, 15])
def test_near_words_equal_comparison_of_all_pairs(spark, partition_words):
    rng = random.Random(4)
    words = made_up_words(rng, "abé", 300, 9) + ["same-start" + w for w in made_up_words(rng, "ab", 60, 9)]
    got = near_words(spark.createDataFrame([(w, len(w)) for w in words], "word string, n long"), partition_words).collect()
    expected = [pair for pair in combinations(words, 2) if near(*pair)]
    assert sorted((r.word, r.near) for r in got) == sorted(expected + [pair[::-1] for pair in expected])
    assert all((r.n, r.near_n) == (len(r.word), len(r.near)) for r in got)


def test_variants_of_a_small_corpus(spark):
    rng = random.Random(6)
    words = made_up_words(rng, "ab", 120, 8) + ["Große", "große", "GROßE", "grosse", "x" * 3000, "x" * 3001, "four", "rare1letters"]
    texts = [" ".join(rng.choices(words, weights=[1 + i % 7 ** 2 for i in range(len(words))], k=400)) + "." for _ in range(20)] + [None, "", "12 ×÷"]
    counts = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    counted = count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3))
    assert {r.word: r.n for r in counted.collect()} == counts
    partners = {w: [v for v in counts if v != w and near(v, w)] for w in counts}
    best = {w: min(p, key=lambda v: (-counts[v], v)) for w, p in partners.items() if p}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    got = spelling_variants(counted).collect()
    assert len(got) == len(counts) and len(form) > 10
    for r in got:
        root = r.word
        while root in form:
            root = form[root]
        assert tuple(r) == (r.word, form.get(r.word), root, counts[r.word], len(partners[r.word]), counts.get(form.get(r.word)))


def test_long_chains_and_empty_tables(spark):
    chain = ["aaaaa" + "b" * i for i in range(12)]
    got = spelling_variants(spark.createDataFrame([(w, 3 ** i) for i, w in enumerate(chain)], "word string, n long")).collect()
    assert {r.root for r in got} == {chain[-1]} and sum(r.form is None for r in got) == 1
    assert spelling_variants(count_words(spark.createDataFrame([], "text string"))).count() == 0
