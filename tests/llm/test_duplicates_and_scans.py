"""Exact de-duplication, licence notices, URL verdicts and source mixes. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
from itertools import product

import pytest
from pyspark.sql import functions as F

from sensorflow.llm.exact_duplicates import exact_duplicates
from sensorflow.llm.licenses import NOTICES, find_licenses
from sensorflow.llm.mixing import cheapest_flow, mix_sources, source_targets
from sensorflow.llm.url_filter import PATH_RULES, filter_urls, hosts_with_name_parts

TEXTS = "text string, source string, doc_id long, length long, count long"


def test_exact_duplicates_equal_a_dictionary_of_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "\n\t", "a b", "a  b", "a b", "b a", "x" * 300 + "1", "x" * 300 + "2", "x" * 300 + "1 "]
    rows = [(rng.choice(texts), None, i, 1, 1) for i in range(120)]
    got = {r.doc_id: r for r in exact_duplicates(spark.createDataFrame(rows, TEXTS)).collect()}
    groups = {}
    for text, _, i, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    assert len(got) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(ids), len(ids), i == min(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_license_notices(spark):
    long_text = "mit dem wort und. " * 3000
    rows = [("Intro text here.\nLicensed under   the APACHE License, version 2.0\nmore", None, 1, 1, 1),
            (long_text + "Released under the MIT License. " + long_text, None, 2, 1, 1), (None, None, 3, 1, 1), ("", None, 4, 1, 1),
            ("We discussed the license of the driver under the old bridge.", None, 5, 1, 1), ("Licensed under CC BY 4.0", None, 6, 1, 1)]
    got = [(r.doc_id, r.license) for r in find_licenses(spark.createDataFrame(rows, TEXTS)).collect()]
    assert sorted(got) == [(1, "Apache-2.0"), (2, "MIT"), (6, "CC-BY-4.0")]


def test_every_notice_finds_its_own_license(spark):
    rows = [(notice, name, i, 1, 1) for i, (name, notice) in enumerate((n, t) for n in NOTICES for t in NOTICES[n])]
    got = find_licenses(spark.createDataFrame(rows, TEXTS)).collect()
    assert {r.doc_id: r.license for r in got} == {i: name for _, name, i, *_ in rows} and min(r.dice for r in got) > 0.9


def test_license_texts_and_wrapped_notices(spark):
    mit, gpl = (next(t for t in NOTICES[name] if t.startswith(start)) for name, start in (("MIT", "Permission is"), ("GPL-3.0", "This program")))
    wrapped = "\n".join(" * " + line for line in textwrap.wrap(re.sub(r"[{}]", "", gpl), 50))
    filler = "The river was calm that day and nobody spoke. " * 30
    texts = ["Copyright (c) 2020 A. Person\n\n" + "\n".join(textwrap.wrap(mit, 70)) + "\n\n" + filler + "\n" + mit, "/*\n" + wrapped + "\n */\nint x;",
             "This project is licensed under the MIT License - see the LICENSE file for details", filler + "Released under\nthe MIT License\n" + filler,
             "This project is licensed under the Duck License - see the LICENSE file for details", mit[:300]]
    got = find_licenses(spark.createDataFrame([(t, None, i, 1, 1) for i, t in enumerate(texts)], TEXTS)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(0, "MIT"), (0, "MIT"), (1, "GPL-3.0"), (2, "MIT"), (3, "MIT")]
    assert all(r.passage in texts[r.doc_id] for r in got)
    assert next(r.passage for r in got if r.doc_id == 3) == "Released under\nthe MIT License"


def verdict_by_hand(url, listed):
    host, path = "", ""
    if url and "://" in url:
        rest = re.split(r"[?#]", url.split("://", 1)[1], maxsplit=1)[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c < "\x80" else c for c in host), slash + path
    fits = [(len(r), r, v) for v, r in PATH_RULES for h, _, p in [r.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    rule, verdict = max(fits)[1:] if fits else (None, "block" if host in listed else "allow")
    return host, path, rule, verdict


@pytest.mark.parametrize("filter_bytes", [64_000_000, 200])
def test_url_verdicts(spark, filter_bytes):
    hosts = ["a.example.net", "EXAMPLE.com", "www.example.com", "x.org", "spam-farm.example.org", "net", "planet", "b.ads.io", "É.org"]
    urls = [f"http://{h}{p}" for h, p in product(hosts, ["", "/", "/en/1?x=/de/", "/de/2#top", "/fr/é", "?q=://x"])]
    urls += [f"https://{'casino' if i % 3 == 0 else 'site'}-{i}.example.io/en/" for i in range(600)] + [None, "", "no scheme", "://", "http://a.net/x"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    listed = hosts_with_name_parts(pages)
    names = {r.host for r in listed.collect()}
    assert "spam-farm.example.org" in names and "casino-0.example.io" in names and "site-1.example.io" not in names
    got = filter_urls(pages, listed, filter_bytes=filter_bytes).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: verdict_by_hand(u, names) for i, u in enumerate(urls)}


def test_targets_share_out_the_excess():
    assert source_targets({"a": 10, "b": 1000, None: 1000}) == {"a": 20, "b": pytest.approx(2995 / 3), None: pytest.approx(5990 / 3)}
    assert source_targets({}) == {}


def test_flow_uses_overlap_before_it_repeats():
    both, only = frozenset("ab"), frozenset("a")
    assert cheapest_flow({only: 100, both: 100}, {"a": 100, "b": 100}) == {only: 100, both: 100}
    assert cheapest_flow({only: 100, both: 100}, {"a": 50, "b": 150}) == {only: 50, both: 150}
    assert cheapest_flow({only: 10}, {"a": 500}) == {only: 20}


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    rows = [("w " * rng.randrange(0, 60), rng.choice(["x", "y", "z", None, "x"]), i, 7, 7) for i in range(3000)] + [(None, "x", 9000, 1, 1)]
    mix, report = mix_sources(spark.createDataFrame(rows, TEXTS))
    targets = {r.source: (r.source_size, r.target) for r in report.collect()}
    got = mix.collect()
    assert len(got) == len(rows) and all(r.taken == r.copies * r.size <= 2 * r.size for r in got)
    for source, (size, target) in targets.items():
        own = [r for r in got if r.sources == [source]]
        assert sum(r.size for r in own) == size and abs(sum(r.taken for r in own) - target) < 120
    again, _ = mix_sources(spark.createDataFrame(rows[::-1], TEXTS).repartition(5))
    assert {(r.doc_id, r.taken) for r in again.collect()} == {(r.doc_id, r.taken) for r in got}


def test_mix_fills_up_with_shorter_documents(spark):
    # One long document among short ones, wordless documents, and clashing column names.
    rng = random.Random(8)
    rows = [("w " * size, source, i, 7, 7) for i, (size, source) in enumerate(
        [(1200, "x"), (900, "x"), (700, "y")] + [(rng.randrange(9), rng.choice("xyz")) for _ in range(700)])]
    documents = spark.createDataFrame(rows, TEXTS).withColumn("sources", F.lit("text")).withColumn("copy", F.lit(1))
    for seed in range(3):
        mix, report = mix_sources(documents, seed=seed)
        targets, got = {r.source: r.target for r in report.collect()}, mix.collect()
        assert len(got) == len(rows) and all(r.copies == 1 for r in got if r.size == 0)
        for source, target in targets.items():
            own = [r for r in got if r.sources == [source] and r.size]
            passes = min(r.copies for r in own)
            short, unused = round(target) - sum(r.taken for r in own), [r.size for r in own if r.copies == passes]
            assert 0 <= short and (len(unused) == len(own) or short < min(unused))


def test_mix_of_overlapping_sources(spark):
    rows = [("a b c d", ["x", "y"][: 1 + i % 2], i) for i in range(40)]
    documents = spark.createDataFrame(rows, "text string, held array<string>, doc_id long")
    mix, report = mix_sources(documents, members=F.col("held"))
    assert {tuple(r.sources) for r in mix.collect()} == {("x",), ("x", "y")} and {r.source: r.source_size for r in report.collect()} == {"x": 160, "y": 80}


def test_empty_tables(spark):
    none = spark.createDataFrame([], TEXTS)
    assert exact_duplicates(none).count() == find_licenses(none).count() == mix_sources(none)[0].count() == 0
    pages = spark.createDataFrame([], "page_id long, url string")
    assert filter_urls(pages, hosts_with_name_parts(pages)).count() == 0
    assert exact_duplicates(none.select(F.lit(None).cast("string").alias("text"), "doc_id")).count() == 0
