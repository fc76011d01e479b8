"""The filter audit against applying the filters one after the other. All rows are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pytest

from sensorflow.llm.filter_audit import audit_filters, failed_filters, positional_popcount

DOCUMENTS = "doc_id long, text string, lang string, copy string, digest long"


def fails(doc_id, text, texts):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None, "E": any(t == text and i < doc_id for i, t in texts)}


def made_up_documents(rng):
    texts = [None, "", " ", "Ä" * 50 + "A", "one $ two", " ".join(f"w{i}" for i in range(200)), "same " * 300, "ABC " + "word " * 20]
    texts += [" ".join(rng.choice("abcdefgXYZ%") + str(rng.randrange(300)) for _ in range(rng.choice([5, 210, 400]))) for _ in range(20)]
    return [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "x", 1) for i in range(150)]


def test_positional_popcount():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 7, 1000):
        words = rng.integers(0, 1 << 32, size, dtype=np.uint32)
        assert positional_popcount(words).tolist() == [int((words >> np.uint32(i) & 1).sum()) for i in range(32)]


def test_equals_filters_applied_in_every_order(spark):
    rows = made_up_documents(random.Random(7))
    texts = [(i, t or "") for i, t, *_ in rows]
    failed = {i: fails(i, t, texts) for i, t in texts}
    tested = failed_filters(spark.createDataFrame(rows, DOCUMENTS).repartition(5))
    assert {r.doc_id: {f: r[f] for f in "ABCDE"} for r in tested.collect()} == failed
    labelled = tested.selectExpr("*", "lang AS part", "doc_id % 3 = 0 AS good", "IF(doc_id % 5 = 0, true, null) AS toxic")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(labelled, list("ABCDE")).collect()}
    assert len(got) == 3 * 600
    for part in ("en", "de", ""):
        own = [i for i, _, lang, *_ in rows if (lang or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        steps = {}
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                out = [i for i in left if failed[i][f]]
                earlier = [i for i in own if i not in left and failed[i][f]]
                left = [i for i in left if not failed[i][f]]
                removed_by[f] += len(out)
                only = [i for i in own if [g for g in "ABCDE" if failed[i][g]] == [f]]
                steps["".join(order), step] = (f, (len(left), len(out), len(earlier), len(only), sum(i % 3 == 0 for i in out), sum(i % 5 == 0 for i in out)))
        for (order, step), (f, counts) in steps.items():
            assert got[part, order, step] == (*counts, removed_by[f])


@pytest.mark.parametrize("filters", ["A", "AB"])
def test_fewer_filters_and_nulls(spark, filters):
    tested = spark.createDataFrame([(None, None, None, None, None), ("x", True, True, True, False)],
                                   "part string, good boolean, toxic boolean, A boolean, B boolean")
    got = sorted(tuple(r)[:5] for r in audit_filters(tested, list(filters)).where("step = 1 AND filter_order LIKE 'A%'").collect())
    assert got == [("", filters, 1, 1, 0), ("x", filters, 1, 0, 1)]


def test_empty_and_repeated_rows(spark):
    none = failed_filters(spark.createDataFrame([], DOCUMENTS)).selectExpr("lang AS part", "A", "true AS good", "true AS toxic")
    assert audit_filters(none, ["A"]).count() == 0
    rows = [(1, "a", "en", "x", 1), (1, "a", "en", "x", 1), (None, "a", "en", "x", 1), (2, "a", None, "x", 1)]
    got = failed_filters(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert sorted((r.doc_id or 0, r.E) for r in got) == [(0, False), (1, False), (1, False), (2, True)]
